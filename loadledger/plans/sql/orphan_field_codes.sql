SELECT foe_code, n_lines FROM orphans
