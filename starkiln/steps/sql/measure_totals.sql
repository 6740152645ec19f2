SELECT 'bronze' AS layer, sum(sls_sales)::BIGINT AS sales_amount, sum(sls_quantity)::BIGINT AS quantity
FROM crm_sales_details
UNION ALL
SELECT 'silver', sum(sls_sales)::BIGINT, sum(sls_quantity)::BIGINT FROM silver_sales
