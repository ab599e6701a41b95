SELECT CAST(row_number() OVER (ORDER BY n_missing DESC, column_name COLLATE "binary") AS INTEGER) AS rank,
       column_name, CAST(n_missing AS BIGINT) AS n_missing
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM priced_unfilled) ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
