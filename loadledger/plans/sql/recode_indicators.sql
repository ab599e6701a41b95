SELECT foe_code, funding_cluster,
       CASE WHEN TRY_CAST(trim(special_course_code, w) AS DOUBLE) = 27 THEN 'Yes' ELSE 'No' END AS special_course_code,
       CASE WHEN TRY_CAST(trim(max_contrib_indicator, w) AS DOUBLE) = 8 THEN 'Yes' ELSE 'No' END AS max_contrib_indicator
FROM rate_card, ws
