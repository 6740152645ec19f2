-- reads crm_customer_next as crm_customer_info
SELECT customer_id, min(customer_key) AS rebuilt_key FROM dim_customers GROUP BY ALL
