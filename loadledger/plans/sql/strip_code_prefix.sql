SELECT foe_code,
       trim(CASE WHEN strpos(foe_detailed, ' - ') > 0 THEN substr(foe_detailed, strpos(foe_detailed, ' - ') + 3) END, w) AS foe_detailed,
       trim(CASE WHEN strpos(foe_narrow, ' - ') > 0 THEN substr(foe_narrow, strpos(foe_narrow, ' - ') + 3) END, w) AS foe_narrow,
       trim(CASE WHEN strpos(foe_broad, ' - ') > 0 THEN substr(foe_broad, strpos(foe_broad, ' - ') + 3) END, w) AS foe_broad
FROM rate_card, ws
