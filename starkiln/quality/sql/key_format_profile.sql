WITH keys(table_name, column_name, value) AS (
    SELECT 'crm_customer_info', 'cst_key', cst_key FROM crm_customer_info
    UNION ALL SELECT 'crm_product_info', 'prd_key', prd_key FROM crm_product_info
    UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM crm_sales_details
    UNION ALL SELECT 'crm_sales_details', 'sls_prd_key', sls_prd_key FROM crm_sales_details
    UNION ALL SELECT 'erp_customer_location', 'cid', cid FROM erp_customer_location
    UNION ALL SELECT 'erp_customer_data', 'cid', cid FROM erp_customer_data
    UNION ALL SELECT 'erp_product_categories', 'id', id FROM erp_product_categories
)
SELECT table_name, column_name,
    value.regexp_replace('[A-Z]', 'A', 'g').regexp_replace('[a-z]', 'a', 'g').regexp_replace('[0-9]', '9', 'g')
        AS key_format,
    count(*) AS n_rows
FROM keys
GROUP BY ALL
