SELECT funding_cluster, foe_code, CAST(sum(eftsl) AS DECIMAL(30,4)) AS eftsl,
       CAST(sum(internal) AS DECIMAL(32,2)) AS internal, CAST(sum(external) AS DECIMAL(32,2)) AS external,
       CAST(sum(internal) - sum(external) AS DECIMAL(33,2)) AS gap,
       CASE WHEN sum(external) = 0 THEN 0.0
            ELSE CAST(sum(internal) - sum(external) AS DOUBLE) / CAST(sum(external) AS DOUBLE) * 100.0 END AS gap_pct,
       count(*) AS providers, count(*) FILTER (WHERE flagged) AS flagged_providers
FROM reconciliation GROUP BY funding_cluster, foe_code
