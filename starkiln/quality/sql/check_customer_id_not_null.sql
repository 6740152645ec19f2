SELECT * EXCLUDE (check_no, reached) FROM quality_suite WHERE check_name = 'customer_id_not_null'
