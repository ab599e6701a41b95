SELECT line_ref, g AS funding_group, string_split(g, ' - ')[1] AS funding_nation, string_split(g, ' - ')[2] AS funding_type
FROM (SELECT line_ref, trim(funding_group, w) AS g FROM enrolment_lines, ws WHERE line_ref IS NOT NULL)
