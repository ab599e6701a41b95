SELECT * FROM current_statement
