, labels AS (
  SELECT line_ref, label FROM (
    SELECT line_ref, CAST(discrepancy AS INTEGER) AS label,
           row_number() OVER (PARTITION BY line_ref ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM review_outcomes
  ) WHERE rn = 1
),
features AS (
  SELECT DISTINCT line_ref, CAST(eftsl AS DOUBLE) AS eftsl, overload, unit_level_code, course_type_broad, funding_nation,
         funding_type, funding_cluster, provider_code
  FROM priced WHERE line_ref <> 0
)
SELECT f.line_ref, l.label, f.eftsl, f.overload, f.unit_level_code, f.course_type_broad, f.funding_nation, f.funding_type,
       f.funding_cluster, f.provider_code
FROM features f JOIN labels l USING (line_ref)
