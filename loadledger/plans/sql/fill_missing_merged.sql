SELECT line_ref, course_id, foe_code, funding_cluster, funding_type, foe_error, special_code, eftsl FROM priced
