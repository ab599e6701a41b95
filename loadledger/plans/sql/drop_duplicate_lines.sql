SELECT DISTINCT * FROM enrolment_lines
