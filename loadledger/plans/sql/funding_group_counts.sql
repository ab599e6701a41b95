SELECT funding_group, count(*) AS n FROM enrolment_lines WHERE funding_group IS NOT NULL GROUP BY funding_group
