SELECT 'sales_customer' AS relation, sls_cust_id::TEXT AS missing_key, count(*) AS n_rows,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM silver_sales ANTI JOIN silver_customers ON cst_id = sls_cust_id
GROUP BY sls_cust_id
UNION ALL
SELECT 'sales_product', upper(rtrim(sls_prd_key, ' ')) AS missing_key, count(*), coalesce(sum(sls_sales), 0)::BIGINT
FROM lookup_product_key
WHERE product_key IS NULL
GROUP BY missing_key
UNION ALL
SELECT 'product_category', upper(rtrim(cat_id, ' ')) AS missing_key, count(*), NULL
FROM silver_products ANTI JOIN silver_categories ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
GROUP BY missing_key
