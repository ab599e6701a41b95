SELECT CASE grouping(broad_code, narrow_code, foe_code) WHEN 0 THEN 'detailed' WHEN 1 THEN 'narrow'
            WHEN 3 THEN 'broad' ELSE 'total' END AS level,
       broad_code, narrow_code, foe_code, CAST(sum(eftsl) AS DECIMAL(28,10)) AS eftsl, count(*) AS n_lines
FROM (SELECT substr(lpad(CAST(foe_code AS VARCHAR), CAST(greatest(6, length(CAST(foe_code AS VARCHAR))) AS INTEGER), '0'), 1, 2) AS broad_code,
             substr(lpad(CAST(foe_code AS VARCHAR), CAST(greatest(6, length(CAST(foe_code AS VARCHAR))) AS INTEGER), '0'), 1, 4) AS narrow_code, foe_code, eftsl
      FROM clean_lines)
GROUP BY ROLLUP (broad_code, narrow_code, foe_code)
