SELECT line_ref, source_file, provider_code, course_id, unit_id, foe_code, unit_level_name, eftsl, extracted_at
FROM clean_lines
ORDER BY line_ref, source_file COLLATE "binary", unit_level_name COLLATE "binary", extracted_at LIMIT 5
