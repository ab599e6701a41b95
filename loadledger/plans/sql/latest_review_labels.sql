SELECT line_ref, review_id, reviewed_at, label, n_reviews FROM (
  SELECT line_ref, review_id, reviewed_at, CAST(discrepancy AS INTEGER) AS label,
         count(*) OVER (PARTITION BY line_ref) AS n_reviews,
         row_number() OVER (PARTITION BY line_ref ORDER BY reviewed_at DESC, review_id DESC) AS rn
  FROM review_outcomes
) WHERE rn = 1
