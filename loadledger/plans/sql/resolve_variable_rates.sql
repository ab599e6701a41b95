SELECT l.line_ref, l.provider_code, l.foe_code, r.funding_cluster, l.eftsl,
       CASE WHEN l.funding_nation = 'Domestic' AND l.funding_type = 'C''wealth Supported'
            THEN r.max_student_contrib * l.eftsl ELSE 0 END AS csp_student_contribution,
       CASE WHEN l.funding_nation = 'Domestic' AND l.funding_type = 'C''wealth Supported'
            THEN r.commonwealth_contrib * l.eftsl ELSE 0 END AS csp_commonwealth_contribution
FROM (
  SELECT *,
         CASE WHEN TRY_CAST(e312_code AS DOUBLE) = 27
                   AND foe_code IN (SELECT foe_code FROM clean_rates WHERE special_course_code = 'Yes') THEN 'e312'
              WHEN TRY_CAST(e392_code AS DOUBLE) = 8
                   AND foe_code IN (SELECT foe_code FROM clean_rates WHERE max_contrib_indicator = 'Yes') THEN 'e392'
              ELSE 'default' END AS choice
  FROM clean_lines WHERE foe_code IN (SELECT foe_code FROM var_codes)
) l
JOIN (
  SELECT *, CASE WHEN special_course_code = 'Yes' THEN 'e312' WHEN max_contrib_indicator = 'Yes' THEN 'e392'
                 ELSE 'default' END AS choice
  FROM clean_rates WHERE foe_code IN (SELECT foe_code FROM var_codes)
) r ON l.foe_code = r.foe_code AND l.choice = r.choice
