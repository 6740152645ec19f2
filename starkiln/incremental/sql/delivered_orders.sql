-- reads crm_sales_changes as crm_sales_details
SELECT * REPLACE (TIMESTAMP '2025-02-01' AS dwh_create_date) FROM silver_sales WHERE sls_ord_num IS NOT NULL
