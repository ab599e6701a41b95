SELECT CAST(row_number() OVER (ORDER BY funding_cluster COLLATE "binary") AS INTEGER) AS position, funding_cluster
FROM (SELECT DISTINCT funding_cluster FROM reconciliation)
