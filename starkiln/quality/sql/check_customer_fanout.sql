SELECT customer_id AS cst_id, count(*) AS n_rows FROM customer_master GROUP BY ALL HAVING n_rows > 1
