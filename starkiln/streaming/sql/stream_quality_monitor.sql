SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS n_lines,
    count(*) - count(sls_ord_num) AS n_null_order_number,
    count(*) FILTER (sls_sales IS DISTINCT FROM raw.sls_sales) AS n_sales_changed,
    count(*) FILTER (sls_price IS DISTINCT FROM raw.sls_price) AS n_price_changed,
    sum(raw.sls_sales)::BIGINT AS bronze_amount, sum(sls_sales)::BIGINT AS silver_amount,
    (bronze_amount = silver_amount) IS TRUE AS reconciled
FROM cleaned_sales_lines
GROUP BY order_month
