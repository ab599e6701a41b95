SELECT count(*) = 0 AS covered, count(*) AS n_missing FROM orphans
