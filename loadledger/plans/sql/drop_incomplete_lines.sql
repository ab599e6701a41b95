SELECT * FROM complete_lines
