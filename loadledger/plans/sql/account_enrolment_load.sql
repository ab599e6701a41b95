SELECT source_file, outcome, count(*) AS n_rows, sum(coalesce(CAST(eftsl AS DECIMAL(18,10)), 0)) AS eftsl
FROM (
  SELECT source_file, eftsl,
         CASE
           WHEN coalesce(CAST(line_ref AS VARCHAR), provider_code, CAST(course_id AS VARCHAR), course_type_broad, CAST(unit_id AS VARCHAR),
                         funding_group, CAST(unit_level_code AS VARCHAR), unit_level_name, unit_foe_detailed, unit_foe_narrow,
                         CAST(foe_code AS VARCHAR), unit_foe_broad, e312_code, e392_code, CAST(extracted_at AS VARCHAR)) IS NULL
             THEN 'grand_total'
           WHEN provider_code || course_type_broad || funding_group || unit_level_name || unit_foe_detailed || unit_foe_narrow
                || unit_foe_broad IS NULL OR extracted_at IS NULL OR line_ref IS NULL
                OR course_id + unit_id + unit_level_code + foe_code + eftsl IS NULL
                OR isnan(course_id + unit_id + unit_level_code + foe_code + eftsl)
             THEN 'incomplete'
           WHEN row_number() OVER (
                  PARTITION BY source_file, line_ref, provider_code, course_id, course_type_broad, unit_id, funding_group,
                    unit_level_code, unit_level_name, unit_foe_detailed, unit_foe_narrow, foe_code, unit_foe_broad, eftsl,
                    e312_code, e392_code, extracted_at) > 1
             THEN 'repeated'
           WHEN CAST(trunc(foe_code) AS BIGINT) NOT IN (SELECT foe_code FROM clean_rates) THEN 'orphan_code'
           WHEN CAST(trunc(foe_code) AS BIGINT) IN (SELECT foe_code FROM var_codes) THEN 'variable_code'
           WHEN string_split(trim(funding_group, w), ' - ')[2] IS DISTINCT FROM 'C''wealth Supported' THEN 'not_supported'
           WHEN string_split(trim(funding_group, w), ' - ')[1] IS DISTINCT FROM 'Domestic' THEN 'not_domestic'
           ELSE 'priced'
         END AS outcome
  FROM enrolment_lines, ws
)
GROUP BY source_file, outcome
