SELECT DISTINCT country, new_gen FROM customer_master ORDER BY ALL NULLS FIRST
