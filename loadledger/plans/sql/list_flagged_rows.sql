SELECT foe_code, CASE WHEN foe_error = 1 THEN 'orphan' ELSE 'variable' END AS kind, foe_error, special_code
FROM priced WHERE foe_error = 1 OR special_code = 1
