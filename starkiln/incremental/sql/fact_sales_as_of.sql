WITH lines AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM silver_sales)
SELECT DISTINCT ON (line) sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_sales, prd_id, prd_start_dt,
    prd_cost, sls_sales - sls_quantity::BIGINT * prd_cost AS margin
FROM lines
LEFT JOIN silver_products ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
    AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, 'infinity')
ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC
