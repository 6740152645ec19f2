WITH keys(key_name, key_value) AS (
    SELECT 'customer', sls_cust_id::TEXT FROM crm_sales_details
    UNION ALL SELECT 'product', upper(rtrim(sls_prd_key, ' ')) FROM crm_sales_details
)
SELECT key_name, key_value, count(*) AS approx_lines, (SELECT count(*) FROM crm_sales_details) AS total_lines
FROM keys
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
HAVING approx_lines * 100 >= (SELECT count(*) FROM crm_sales_details)
