SELECT 'special_course_code' AS column_name, 'raw' AS stage, special_course_code AS value, count(*) AS n
FROM rate_card WHERE special_course_code IS NOT NULL GROUP BY special_course_code
UNION ALL
SELECT 'max_contrib_indicator', 'raw', max_contrib_indicator, count(*)
FROM rate_card WHERE max_contrib_indicator IS NOT NULL GROUP BY max_contrib_indicator
UNION ALL
SELECT 'special_course_code', 'recoded', v, count(*) FROM (
  SELECT CASE WHEN TRY_CAST(trim(special_course_code, w) AS DOUBLE) = 27 THEN 'Yes' ELSE 'No' END AS v FROM rate_card, ws
) GROUP BY v
UNION ALL
SELECT 'max_contrib_indicator', 'recoded', v, count(*) FROM (
  SELECT CASE WHEN TRY_CAST(trim(max_contrib_indicator, w) AS DOUBLE) = 8 THEN 'Yes' ELSE 'No' END AS v FROM rate_card, ws
) GROUP BY v
