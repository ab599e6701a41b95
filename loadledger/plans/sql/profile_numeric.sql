SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (
  SELECT 'course_id' AS column_name, course_id AS v FROM enrolment_lines
  UNION ALL SELECT 'unit_id', unit_id FROM enrolment_lines
  UNION ALL SELECT 'unit_level_code', unit_level_code FROM enrolment_lines
  UNION ALL SELECT 'foe_code', foe_code FROM enrolment_lines
  UNION ALL SELECT 'eftsl', eftsl FROM enrolment_lines
) GROUP BY column_name
