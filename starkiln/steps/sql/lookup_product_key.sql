SELECT line.* EXCLUDE (dwh_create_date), product_key
FROM silver_sales AS line LEFT JOIN dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
