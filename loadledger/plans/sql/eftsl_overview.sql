SELECT funding_nation, course_type_broad, funding_type,
       CAST(grouping(funding_nation, course_type_broad, funding_type) AS INTEGER) AS grouping_level,
       CAST(sum(eftsl) AS DECIMAL(28,10)) AS total_eftsl, count(*) AS n_lines
FROM priced WHERE line_ref <> 0
GROUP BY CUBE (funding_nation, course_type_broad, funding_type)
