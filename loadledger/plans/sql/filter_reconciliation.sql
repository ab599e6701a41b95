SELECT * FROM reconciliation WHERE funding_cluster = 'Funding Cluster 2' AND contains(foe_code, '01')
