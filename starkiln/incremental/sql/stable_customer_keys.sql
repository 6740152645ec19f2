WITH stored AS (SELECT customer_id, min(customer_key) AS stored_key FROM dim_customers GROUP BY ALL)
SELECT customer_id,
    coalesce(
        stored_key,
        (SELECT count(*) FROM dim_customers) + row_number() OVER (PARTITION BY stored_key ORDER BY customer_id)
    ) AS customer_key,
    CASE WHEN stored_key IS NULL THEN 'new' WHEN rebuilt_key IS NULL THEN 'retired' ELSE 'kept' END AS status,
    rebuilt_key
FROM stored FULL JOIN rebuilt_customer_keys USING (customer_id)
