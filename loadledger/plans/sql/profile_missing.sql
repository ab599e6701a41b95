SELECT 'enrolment_lines' AS table_name, column_name, CAST(n_missing AS BIGINT) AS n_missing FROM (
  UNPIVOT (SELECT count(*) - count(source_file) AS source_file, count(*) - count(line_ref) AS line_ref,
                  count(*) - count(provider_code) AS provider_code, count(*) - count(course_id) AS course_id,
                  count(*) - count(course_type_broad) AS course_type_broad, count(*) - count(unit_id) AS unit_id,
                  count(*) - count(funding_group) AS funding_group, count(*) - count(unit_level_code) AS unit_level_code,
                  count(*) - count(unit_level_name) AS unit_level_name, count(*) - count(unit_foe_detailed) AS unit_foe_detailed,
                  count(*) - count(unit_foe_narrow) AS unit_foe_narrow, count(*) - count(foe_code) AS foe_code,
                  count(*) - count(unit_foe_broad) AS unit_foe_broad, count(*) - count(eftsl) AS eftsl,
                  count(*) - count(e312_code) AS e312_code, count(*) - count(e392_code) AS e392_code,
                  count(*) - count(extracted_at) AS extracted_at FROM enrolment_lines)
  ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
UNION ALL
SELECT 'rate_card', column_name, CAST(n_missing AS BIGINT) FROM (
  UNPIVOT (SELECT count(*) - count(funding_cluster) AS funding_cluster, count(*) - count(foe_code) AS foe_code,
                  count(*) - count(max_student_contrib) AS max_student_contrib,
                  count(*) - count(commonwealth_contrib) AS commonwealth_contrib,
                  count(*) - count(max_student_contrib_gf) AS max_student_contrib_gf,
                  count(*) - count(commonwealth_contrib_gf) AS commonwealth_contrib_gf,
                  count(*) - count(is_funding_cluster_variable) AS is_funding_cluster_variable,
                  count(*) - count(special_course_code) AS special_course_code,
                  count(*) - count(max_contrib_indicator) AS max_contrib_indicator,
                  count(*) - count(foe_detailed_title) AS foe_detailed_title, count(*) - count(foe_detailed) AS foe_detailed,
                  count(*) - count(foe_narrow) AS foe_narrow, count(*) - count(foe_broad) AS foe_broad FROM rate_card)
  ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
