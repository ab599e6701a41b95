SELECT trim(source_file, w) AS source_file, line_ref, trim(provider_code, w) AS provider_code,
       trim(course_type_broad, w) AS course_type_broad, trim(funding_group, w) AS funding_group,
       trim(unit_level_name, w) AS unit_level_name, trim(unit_foe_detailed, w) AS unit_foe_detailed,
       trim(unit_foe_narrow, w) AS unit_foe_narrow, trim(unit_foe_broad, w) AS unit_foe_broad,
       trim(e312_code, w) AS e312_code, trim(e392_code, w) AS e392_code
FROM enrolment_lines, ws
