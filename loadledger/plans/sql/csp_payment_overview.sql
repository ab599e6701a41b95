SELECT CASE grouping(course_id, unit_id, foe_code, funding_cluster)
         WHEN 7 THEN 'course' WHEN 11 THEN 'unit' WHEN 13 THEN 'field' WHEN 14 THEN 'cluster' ELSE 'total' END AS dimension,
       course_id, unit_id, foe_code, funding_cluster,
       CAST(sum(eftsl) AS DECIMAL(28,10)) AS eftsl,
       CAST(sum(CAST(round(csp_commonwealth_contribution, 2) AS DECIMAL(14,2))) AS DECIMAL(24,2)) AS payment
FROM priced WHERE funding_type = 'C''wealth Supported'
GROUP BY GROUPING SETS ((course_id), (unit_id), (foe_code), (funding_cluster), ())
