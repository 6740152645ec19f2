-- reads merged_raw_products as crm_product_info
SELECT * EXCLUDE (dwh_create_date) FROM silver_products
