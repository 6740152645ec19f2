WITH marts AS (
    SELECT merged, date_trunc('month', sls_order_dt)::DATE AS order_month,
        upper(rtrim(sls_prd_key, ' ')) AS product_number, count(*) AS n_lines, count(DISTINCT sls_ord_num) AS n_orders,
        coalesce(sum(sls_quantity), 0)::BIGINT AS quantity, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM (SELECT false AS merged, * FROM silver_sales UNION ALL SELECT true, * FROM merge_sales_orders)
    GROUP BY ALL
)
SELECT * EXCLUDE (merged), bool_and(merged) AS changed FROM marts GROUP BY ALL HAVING bool_or(merged)
