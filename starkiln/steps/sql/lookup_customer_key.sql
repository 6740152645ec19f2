SELECT line.* EXCLUDE (dwh_create_date), customer_key
FROM silver_sales AS line LEFT JOIN dim_customers ON customer_id = sls_cust_id
