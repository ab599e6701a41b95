SELECT provider_code, line_ref, course_id, course_type_broad, unit_id, foe_code, funding_nation, funding_type,
       funding_cluster, eftsl, foe_detailed, is_funding_cluster_variable, foe_error, special_code,
       csp_student_contribution, csp_commonwealth_contribution, total_funding, overload
FROM priced
