, labels AS (
  SELECT line_ref, label FROM (
    SELECT line_ref, CAST(discrepancy AS INTEGER) AS label,
           row_number() OVER (PARTITION BY line_ref ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM review_outcomes
  ) WHERE rn = 1
),
scored AS (
  SELECT l.label, CAST(f.eftsl AS DOUBLE) / 4 AS score
  FROM (SELECT DISTINCT line_ref, eftsl FROM priced WHERE line_ref <> 0) f JOIN labels l USING (line_ref)
),
pos AS (SELECT score FROM scored WHERE label = 1),
neg AS (SELECT score FROM scored WHERE label = 0),
per_pos AS (
  SELECT p.score, (SELECT count(*) FROM neg WHERE neg.score < p.score) + 0.5 * (SELECT count(*) FROM neg WHERE neg.score = p.score) AS wins
  FROM pos p
)
SELECT (SELECT count(*) FROM pos) AS n_pos, (SELECT count(*) FROM neg) AS n_neg,
       CASE WHEN (SELECT count(*) FROM pos) = 0 OR (SELECT count(*) FROM neg) = 0 THEN NULL
            ELSE (SELECT sum(wins) FROM per_pos) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS roc_auc
