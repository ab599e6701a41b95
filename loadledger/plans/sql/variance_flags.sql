SELECT provider_code, funding_cluster, foe_code, delta, pct, flagged FROM reconciliation
