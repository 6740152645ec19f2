SELECT 1 AS step, 'crm_customer_info' AS table_name, count(*) AS n_rows FROM crm_customer_info
UNION ALL SELECT 2, 'crm_product_info', count(*) FROM crm_product_info
UNION ALL SELECT 3, 'crm_sales_details', count(*) FROM crm_sales_details
UNION ALL SELECT 4, 'erp_customer_location', count(*) FROM erp_customer_location
UNION ALL SELECT 5, 'erp_customer_data', count(*) FROM erp_customer_data
UNION ALL SELECT 6, 'erp_product_categories', count(*) FROM erp_product_categories
