SELECT CAST(row_number() OVER (ORDER BY abs(gap) DESC, provider_code) AS INTEGER) AS rank, provider_code,
       internal, external, gap, gap_pct, flagged_rows
FROM (
  SELECT provider_code, CAST(sum(internal) AS DECIMAL(32,2)) AS internal, CAST(sum(external) AS DECIMAL(32,2)) AS external,
         CAST(sum(internal) - sum(external) AS DECIMAL(33,2)) AS gap,
         CASE WHEN sum(external) = 0 THEN 0.0
              ELSE CAST(sum(internal) - sum(external) AS DOUBLE) / CAST(sum(external) AS DOUBLE) * 100.0 END AS gap_pct,
         count(*) FILTER (WHERE flagged) AS flagged_rows
  FROM reconciliation GROUP BY provider_code
)
ORDER BY abs(gap) DESC, provider_code LIMIT 10
