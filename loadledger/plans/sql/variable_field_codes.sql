SELECT foe_code, n_rate_rows FROM var_codes
