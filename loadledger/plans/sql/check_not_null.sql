SELECT table_name, column_name, n_rows FROM (
  SELECT 'dim_field' AS table_name, 'foe_code' AS column_name, count(*) FILTER (WHERE foe_code IS NULL) AS n_rows FROM dim_field
  UNION ALL SELECT 'dim_field', 'foe_name', count(*) FILTER (WHERE foe_name IS NULL) FROM dim_field
  UNION ALL SELECT 'dim_cluster', 'cluster_code', count(*) FILTER (WHERE cluster_code IS NULL) FROM dim_cluster
  UNION ALL SELECT 'dim_cluster', 'funding_cluster', count(*) FILTER (WHERE funding_cluster IS NULL) FROM dim_cluster
  UNION ALL SELECT 'dim_course', 'course_id', count(*) FILTER (WHERE course_id IS NULL) FROM dim_course
  UNION ALL SELECT 'dim_course', 'course_type', count(*) FILTER (WHERE course_type IS NULL) FROM dim_course
  UNION ALL SELECT 'fact_funding', 'foe_code', count(*) FILTER (WHERE foe_code IS NULL) FROM fact_funding
  UNION ALL SELECT 'fact_funding', 'eftsl', count(*) FILTER (WHERE eftsl IS NULL) FROM fact_funding
) WHERE n_rows > 0
