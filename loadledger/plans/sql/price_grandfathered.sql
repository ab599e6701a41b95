SELECT provider_code, foe_code, CAST(sum(eftsl) AS DECIMAL(20,4)) AS eftsl,
       CAST(sum(cur) AS DECIMAL(22,2)) AS current_commonwealth, CAST(sum(gf) AS DECIMAL(22,2)) AS grandfathered_commonwealth,
       CAST(sum(cur) - sum(gf) AS DECIMAL(23,2)) AS difference
FROM (
  SELECT provider_code, CAST(foe_code AS INTEGER) AS foe_code, CAST(round(eftsl, 4) AS DECIMAL(10,4)) AS eftsl,
         CAST(round(csp_commonwealth_contribution, 2) AS DECIMAL(12,2)) AS cur,
         CAST(round(CASE WHEN funding_nation = 'Domestic' AND funding_type = 'C''wealth Supported'
                         THEN commonwealth_contrib_gf * eftsl ELSE 0 END, 2) AS DECIMAL(12,2)) AS gf
  FROM priced WHERE is_funding_cluster_variable <> '0' AND funding_type = 'C''wealth Supported'
) GROUP BY provider_code, foe_code
