SELECT provider_code, course_type_broad, count(*) AS n_lines, count(*) FILTER (WHERE eftsl > 3) AS overloaded,
       CAST(coalesce(sum(eftsl) FILTER (WHERE eftsl > 3), 0) AS DECIMAL(28,10)) AS overloaded_eftsl
FROM clean_lines GROUP BY provider_code, course_type_broad
