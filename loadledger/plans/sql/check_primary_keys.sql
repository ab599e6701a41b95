SELECT 'dim_field' AS table_name, 'foe_code' AS column_name, CAST(foe_code AS VARCHAR) AS value, count(*) AS n_rows
FROM dim_field GROUP BY foe_code HAVING foe_code IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_cluster', 'cluster_code', CAST(cluster_code AS VARCHAR), count(*)
FROM dim_cluster GROUP BY cluster_code HAVING cluster_code IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_course', 'course_id', CAST(course_id AS VARCHAR), count(*)
FROM dim_course GROUP BY course_id HAVING course_id IS NULL OR count(*) > 1
