SELECT statement_id, provider_code, funding_cluster, foe_code,
       CAST(row_number() OVER revisions AS INTEGER) AS revision, issued_at, statement_amount,
       lag(statement_amount) OVER revisions AS previous_amount,
       statement_amount - lag(statement_amount) OVER revisions AS change, rn = 1 AS is_current
FROM statement_ranked
WINDOW revisions AS (PARTITION BY provider_code, funding_cluster, foe_code ORDER BY issued_at, statement_id)
