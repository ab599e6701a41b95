SELECT CAST(coalesce(sum(eftsl), 0) AS DECIMAL(30,4)) AS total_eftsl,
       CAST(coalesce(sum(internal), 0) AS DECIMAL(32,2)) AS total_internal,
       CAST(coalesce(sum(external), 0) AS DECIMAL(32,2)) AS total_external,
       CAST(coalesce(sum(internal), 0) - coalesce(sum(external), 0) AS DECIMAL(33,2)) AS gap,
       CASE WHEN coalesce(sum(external), 0) = 0 THEN 0.0
            ELSE CAST(coalesce(sum(internal), 0) - coalesce(sum(external), 0) AS DOUBLE)
                 / CAST(sum(external) AS DOUBLE) * 100.0 END AS gap_pct
FROM reconciliation WHERE funding_cluster = 'Funding Cluster 2' AND contains(foe_code, '01')
