SELECT sls_ord_num AS order_number, min(sls_cust_id) AS customer_id, min(sls_order_dt) AS order_date,
    if(bool_or(sls_ship_dt IS NULL), NULL, max(sls_ship_dt)) AS shipping_date, max(sls_due_dt) AS due_date,
    count(*) AS n_lines, count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS n_products,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
    shipping_date > due_date AS is_late
FROM silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
