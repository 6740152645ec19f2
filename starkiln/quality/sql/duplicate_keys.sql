WITH keyed(table_name, key_value, rest) AS (
    SELECT 'crm_customer_info', cst_id::TEXT,
        [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date::TEXT]
    FROM crm_customer_info
    UNION ALL
    SELECT 'crm_product_info', prd_id::TEXT,
        [prd_key, prd_nm, prd_cost::TEXT, prd_line, prd_start_dt::TEXT, prd_end_dt::TEXT]
    FROM crm_product_info
    UNION ALL
    SELECT 'erp_customer_location', upper(rtrim(cid, ' ')), [cntry] FROM silver_locations
    UNION ALL
    SELECT 'erp_customer_data', upper(rtrim(cid, ' ')), [bdate::TEXT, gen] FROM silver_demographics
    UNION ALL
    SELECT 'erp_product_categories', upper(rtrim(id, ' ')), [cat, subcat, maintenance] FROM erp_product_categories
)
SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT rest) AS n_variants
FROM keyed
GROUP BY ALL
HAVING n_rows > 1
