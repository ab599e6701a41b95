SELECT line_ref, CAST(trunc(course_id) AS BIGINT) AS course_id, CAST(trunc(unit_id) AS BIGINT) AS unit_id,
       CAST(trunc(unit_level_code) AS BIGINT) AS unit_level_code, CAST(trunc(foe_code) AS BIGINT) AS foe_code
FROM complete_lines
