, labels AS (
  SELECT line_ref, label FROM (
    SELECT line_ref, CAST(discrepancy AS INTEGER) AS label,
           row_number() OVER (PARTITION BY line_ref ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM review_outcomes
  ) WHERE rn = 1
),
scored AS (
  SELECT l.label, CASE WHEN CAST(f.eftsl AS DOUBLE) / 4 > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM (SELECT DISTINCT line_ref, eftsl FROM priced WHERE line_ref <> 0) f JOIN labels l USING (line_ref)
),
counts AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM scored
),
rates AS (
  SELECT n, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM counts
)
SELECT n, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM rates
