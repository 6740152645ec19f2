SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, new_gen, birthdate NULLS FIRST) AS customer_key, *
FROM customer_master
