-- Stages of the funding pipeline written in plain SQL (DuckDB dialect) over
-- the landed tables enrolment_lines, rate_card, funding_statement and
-- review_outcomes.  Each job's reference query appends its final SELECT.
WITH
ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
      || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
      || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
      || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
complete_lines AS (
  SELECT * FROM enrolment_lines
  WHERE source_file IS NOT NULL AND line_ref IS NOT NULL AND provider_code IS NOT NULL
    AND course_id IS NOT NULL AND NOT isnan(course_id) AND course_type_broad IS NOT NULL
    AND unit_id IS NOT NULL AND NOT isnan(unit_id) AND funding_group IS NOT NULL
    AND unit_level_code IS NOT NULL AND NOT isnan(unit_level_code) AND unit_level_name IS NOT NULL
    AND unit_foe_detailed IS NOT NULL AND unit_foe_narrow IS NOT NULL
    AND foe_code IS NOT NULL AND NOT isnan(foe_code) AND unit_foe_broad IS NOT NULL
    AND eftsl IS NOT NULL AND NOT isnan(eftsl) AND extracted_at IS NOT NULL
),
distinct_lines AS (SELECT DISTINCT * FROM complete_lines),
stripped_lines AS (
  SELECT trim(source_file, w) AS source_file, line_ref, trim(provider_code, w) AS provider_code, course_id,
         trim(course_type_broad, w) AS course_type_broad, unit_id, trim(funding_group, w) AS funding_group,
         unit_level_code, trim(unit_level_name, w) AS unit_level_name, trim(unit_foe_detailed, w) AS unit_foe_detailed,
         trim(unit_foe_narrow, w) AS unit_foe_narrow, foe_code, trim(unit_foe_broad, w) AS unit_foe_broad, eftsl,
         trim(e312_code, w) AS e312_code, trim(e392_code, w) AS e392_code, extracted_at
  FROM distinct_lines, ws
),
clean_lines AS (
  SELECT source_file, line_ref, provider_code, CAST(trunc(course_id) AS BIGINT) AS course_id, course_type_broad,
         CAST(trunc(unit_id) AS BIGINT) AS unit_id, CAST(trunc(unit_level_code) AS BIGINT) AS unit_level_code,
         unit_level_name, unit_foe_detailed, unit_foe_narrow, CAST(trunc(foe_code) AS BIGINT) AS foe_code,
         unit_foe_broad, CAST(eftsl AS DECIMAL(18,10)) AS eftsl, e312_code, e392_code, extracted_at,
         string_split(funding_group, ' - ')[1] AS funding_nation,
         string_split(funding_group, ' - ')[2] AS funding_type
  FROM stripped_lines
),
distinct_rates AS (SELECT DISTINCT * FROM rate_card),
stripped_rates AS (
  SELECT trim(funding_cluster, w) AS funding_cluster, foe_code, max_student_contrib, commonwealth_contrib,
         max_student_contrib_gf, commonwealth_contrib_gf,
         trim(is_funding_cluster_variable, w) AS is_funding_cluster_variable,
         trim(special_course_code, w) AS special_course_code, trim(max_contrib_indicator, w) AS max_contrib_indicator,
         trim(foe_detailed_title, w) AS foe_detailed_title, trim(foe_detailed, w) AS foe_detailed,
         trim(foe_narrow, w) AS foe_narrow, trim(foe_broad, w) AS foe_broad
  FROM distinct_rates, ws
),
clean_rates AS (
  SELECT funding_cluster, foe_code, max_student_contrib, commonwealth_contrib, max_student_contrib_gf,
         commonwealth_contrib_gf, is_funding_cluster_variable,
         CASE WHEN TRY_CAST(special_course_code AS DOUBLE) = 27 THEN 'Yes' ELSE 'No' END AS special_course_code,
         CASE WHEN TRY_CAST(max_contrib_indicator AS DOUBLE) = 8 THEN 'Yes' ELSE 'No' END AS max_contrib_indicator,
         foe_detailed_title,
         trim(CASE WHEN strpos(foe_detailed, ' - ') > 0 THEN substr(foe_detailed, strpos(foe_detailed, ' - ') + 3) END, w) AS foe_detailed,
         trim(CASE WHEN strpos(foe_narrow, ' - ') > 0 THEN substr(foe_narrow, strpos(foe_narrow, ' - ') + 3) END, w) AS foe_narrow,
         trim(CASE WHEN strpos(foe_broad, ' - ') > 0 THEN substr(foe_broad, strpos(foe_broad, ' - ') + 3) END, w) AS foe_broad
  FROM stripped_rates, ws
),
var_codes AS (
  SELECT foe_code, count(*) AS n_rate_rows FROM clean_rates GROUP BY foe_code
  HAVING max(CASE WHEN is_funding_cluster_variable = 'Yes' THEN 1 ELSE 0 END) = 1
),
orphans AS (
  SELECT foe_code, count(*) AS n_lines FROM clean_lines
  WHERE foe_code IS NOT NULL AND foe_code NOT IN (SELECT foe_code FROM clean_rates)
  GROUP BY foe_code
),
remaining_rates AS (SELECT * FROM clean_rates WHERE foe_code NOT IN (SELECT foe_code FROM var_codes)),
lines_ok AS (
  SELECT * FROM clean_lines WHERE foe_code IS NULL OR foe_code NOT IN (SELECT foe_code FROM orphans)
),
merged AS (
  SELECT l.source_file, l.line_ref, l.provider_code, l.course_id, l.course_type_broad, l.unit_id, l.unit_level_code,
         l.unit_level_name, l.unit_foe_detailed, l.unit_foe_narrow, coalesce(l.foe_code, r.foe_code) AS foe_code,
         l.unit_foe_broad, l.eftsl, l.e312_code, l.e392_code, l.extracted_at, l.funding_nation, l.funding_type,
         r.funding_cluster, r.max_student_contrib, r.commonwealth_contrib, r.max_student_contrib_gf,
         r.commonwealth_contrib_gf, r.is_funding_cluster_variable, r.special_course_code, r.max_contrib_indicator,
         r.foe_detailed_title, r.foe_detailed, r.foe_narrow, r.foe_broad, 0 AS foe_error, 0 AS special_code
  FROM lines_ok l FULL OUTER JOIN remaining_rates r ON l.foe_code = r.foe_code
  UNION ALL
  SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, foe_code, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 1, NULL
  FROM orphans
  UNION ALL
  SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, foe_code, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 1
  FROM var_codes
),
contributions AS (
  SELECT *,
         CASE WHEN funding_nation = 'Domestic' AND funding_type = 'C''wealth Supported'
              THEN CAST(max_student_contrib AS DECIMAL(12,2)) * eftsl ELSE 0 END AS csp_student_contribution,
         CASE WHEN funding_nation = 'Domestic' AND funding_type = 'C''wealth Supported'
              THEN CAST(commonwealth_contrib AS DECIMAL(12,2)) * eftsl ELSE 0 END AS csp_commonwealth_contribution
  FROM merged
),
priced_unfilled AS (
  SELECT *, csp_student_contribution + csp_commonwealth_contribution AS total_funding,
         CASE WHEN eftsl > 3 THEN 1 ELSE 0 END AS overload
  FROM contributions
),
priced AS (
  SELECT coalesce(source_file, '0') AS source_file, coalesce(line_ref, 0) AS line_ref,
         coalesce(provider_code, '0') AS provider_code, coalesce(course_id, 0) AS course_id,
         coalesce(course_type_broad, '0') AS course_type_broad, coalesce(unit_id, 0) AS unit_id,
         coalesce(unit_level_code, 0) AS unit_level_code, coalesce(unit_level_name, '0') AS unit_level_name,
         coalesce(unit_foe_detailed, '0') AS unit_foe_detailed, coalesce(unit_foe_narrow, '0') AS unit_foe_narrow,
         coalesce(foe_code, 0) AS foe_code, coalesce(unit_foe_broad, '0') AS unit_foe_broad,
         coalesce(eftsl, 0) AS eftsl, coalesce(e312_code, '0') AS e312_code, coalesce(e392_code, '0') AS e392_code,
         extracted_at, coalesce(funding_nation, '0') AS funding_nation, coalesce(funding_type, '0') AS funding_type,
         coalesce(funding_cluster, '0') AS funding_cluster, coalesce(max_student_contrib, 0) AS max_student_contrib,
         coalesce(commonwealth_contrib, 0) AS commonwealth_contrib,
         coalesce(max_student_contrib_gf, 0) AS max_student_contrib_gf,
         coalesce(commonwealth_contrib_gf, 0) AS commonwealth_contrib_gf,
         coalesce(is_funding_cluster_variable, '0') AS is_funding_cluster_variable,
         coalesce(special_course_code, '0') AS special_course_code,
         coalesce(max_contrib_indicator, '0') AS max_contrib_indicator,
         coalesce(foe_detailed_title, '0') AS foe_detailed_title, coalesce(foe_detailed, '0') AS foe_detailed,
         coalesce(foe_narrow, '0') AS foe_narrow, coalesce(foe_broad, '0') AS foe_broad,
         coalesce(foe_error, 0) AS foe_error, coalesce(special_code, 0) AS special_code,
         coalesce(csp_student_contribution, 0) AS csp_student_contribution,
         coalesce(csp_commonwealth_contribution, 0) AS csp_commonwealth_contribution,
         coalesce(csp_student_contribution, 0) + coalesce(csp_commonwealth_contribution, 0) AS total_funding,
         overload
  FROM priced_unfilled
),
dim_field AS (SELECT DISTINCT CAST(foe_code AS INTEGER) AS foe_code, foe_detailed AS foe_name FROM priced),
cluster_firsts AS (
  SELECT funding_cluster,
         min((CASE WHEN foe_error = 1 THEN 1 WHEN special_code = 1 THEN 2 ELSE 0 END) * 100000000 + foe_code) AS first_key
  FROM priced GROUP BY funding_cluster
),
dim_cluster AS (
  SELECT CAST(row_number() OVER (ORDER BY first_key, funding_cluster) AS INTEGER) AS cluster_code, funding_cluster
  FROM cluster_firsts
),
dim_course AS (
  SELECT DISTINCT CAST(course_id AS INTEGER) AS course_id, course_type_broad AS course_type FROM priced WHERE course_id <> 0
),
fact_wide AS (
  SELECT p.provider_code, CAST(p.foe_code AS INTEGER) AS foe_code, c.cluster_code, CAST(p.course_id AS INTEGER) AS course_id,
         CAST(round(p.eftsl, 4) AS DECIMAL(10,4)) AS eftsl,
         CAST(round(p.csp_student_contribution, 2) AS DECIMAL(12,2)) AS csp_student_contribution,
         CAST(round(p.csp_commonwealth_contribution, 2) AS DECIMAL(12,2)) AS csp_commonwealth_contribution,
         p.funding_cluster
  FROM priced p LEFT JOIN dim_cluster c ON p.funding_cluster = c.funding_cluster
  WHERE p.is_funding_cluster_variable <> '0' AND p.funding_type = 'C''wealth Supported'
),
fact_funding AS (
  SELECT provider_code, foe_code, cluster_code, course_id, eftsl, csp_student_contribution, csp_commonwealth_contribution
  FROM fact_wide
),
statement_ranked AS (
  SELECT provider_code, trim(funding_cluster, w) AS funding_cluster, CAST(trim(foe_code, w) AS BIGINT) AS foe_code,
         statement_id, statement_amount, issued_at,
         row_number() OVER (PARTITION BY provider_code, trim(funding_cluster, w), CAST(trim(foe_code, w) AS BIGINT)
                            ORDER BY issued_at DESC, statement_id DESC) AS rn
  FROM funding_statement, ws
),
current_statement AS (
  SELECT provider_code, funding_cluster, foe_code, statement_id, statement_amount, issued_at
  FROM statement_ranked WHERE rn = 1
),
internal_side AS (
  SELECT f.provider_code, c.funding_cluster, CAST(f.foe_code AS BIGINT) AS foe_code,
         sum(f.eftsl) AS eftsl, sum(f.csp_commonwealth_contribution) AS internal
  FROM fact_funding f JOIN dim_cluster c ON f.cluster_code = c.cluster_code
  GROUP BY 1, 2, 3
),
recon_base AS (
  SELECT coalesce(i.provider_code, s.provider_code) AS provider_code,
         coalesce(i.funding_cluster, s.funding_cluster) AS funding_cluster,
         coalesce(i.foe_code, s.foe_code) AS code,
         CAST(coalesce(i.eftsl, 0) AS DECIMAL(20,4)) AS eftsl,
         CAST(coalesce(i.internal, 0) AS DECIMAL(22,2)) AS internal,
         CAST(coalesce(s.statement_amount, 0) AS DECIMAL(22,2)) AS external
  FROM internal_side i FULL OUTER JOIN current_statement s
    ON i.provider_code = s.provider_code AND i.funding_cluster = s.funding_cluster AND i.foe_code = s.foe_code
),
reconciliation AS (
  SELECT b.provider_code, b.funding_cluster, lpad(CAST(b.code AS VARCHAR), CAST(greatest(6, length(CAST(b.code AS VARCHAR))) AS INTEGER), '0') AS foe_code, d.foe_name,
         b.eftsl, b.internal, b.external, CAST(b.internal - b.external AS DECIMAL(23,2)) AS delta,
         CASE WHEN b.external = 0 THEN 0.0
              ELSE CAST(b.internal - b.external AS DOUBLE) / CAST(b.external AS DOUBLE) * 100.0 END AS pct,
         abs(CASE WHEN b.external = 0 THEN 0.0
              ELSE CAST(b.internal - b.external AS DOUBLE) / CAST(b.external AS DOUBLE) * 100.0 END) >= 10 AS flagged,
         b.external = 0 AS external_zero
  FROM recon_base b LEFT JOIN dim_field d ON b.code = d.foe_code
)
