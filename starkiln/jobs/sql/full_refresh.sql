-- reads crm_customer_next as crm_customer_info
SELECT * REPLACE (TIMESTAMP '2025-02-01' AS dwh_create_date) FROM silver_customers
