, sides AS (
  SELECT coalesce(i.provider_code, s.provider_code) AS provider_code, i.internal, s.statement_amount AS external,
         i.provider_code IS NOT NULL AS calc, s.provider_code IS NOT NULL AS stated
  FROM internal_side i FULL OUTER JOIN current_statement s
    ON i.provider_code = s.provider_code AND i.funding_cluster = s.funding_cluster AND i.foe_code = s.foe_code
)
SELECT provider_code, count(*) FILTER (WHERE calc AND stated) AS keys_matched,
       count(*) FILTER (WHERE calc AND NOT stated) AS keys_without_statement,
       count(*) FILTER (WHERE stated AND NOT calc) AS keys_without_calculation,
       CAST(coalesce(sum(internal) FILTER (WHERE calc AND NOT stated), 0) AS DECIMAL(22,2)) AS unstated_internal,
       CAST(coalesce(sum(external) FILTER (WHERE stated AND NOT calc), 0) AS DECIMAL(22,2)) AS uncalculated_external
FROM sides GROUP BY provider_code
