SELECT sls_order_dt AS order_date, category, count(*) AS n_lines, coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM lookup_product_key LEFT JOIN dim_products USING (product_key)
GROUP BY ALL
