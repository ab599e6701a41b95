SELECT line_ref, provider_code, foe_code, eftsl FROM clean_lines
WHERE regexp_matches(CAST(foe_code AS VARCHAR), '130101|990000')
