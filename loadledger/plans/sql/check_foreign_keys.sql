SELECT 'foe_code' AS column_name, CAST(foe_code AS VARCHAR) AS value, count(*) AS n_rows FROM fact_funding
WHERE foe_code IS NOT NULL AND foe_code NOT IN (SELECT foe_code FROM dim_field WHERE foe_code IS NOT NULL) GROUP BY foe_code
UNION ALL
SELECT 'cluster_code', CAST(cluster_code AS VARCHAR), count(*) FROM fact_funding
WHERE cluster_code IS NOT NULL AND cluster_code NOT IN (SELECT cluster_code FROM dim_cluster WHERE cluster_code IS NOT NULL) GROUP BY cluster_code
UNION ALL
SELECT 'course_id', CAST(course_id AS VARCHAR), count(*) FROM fact_funding
WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM dim_course WHERE course_id IS NOT NULL) GROUP BY course_id
