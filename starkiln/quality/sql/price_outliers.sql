WITH priced AS (
    SELECT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product_number, sls_order_dt, sls_price,
        median(sls_price::DOUBLE) OVER (PARTITION BY product_number) AS median_price
    FROM silver_sales
    WHERE sls_prd_key IS NOT NULL AND sls_price > 0
)
SELECT *, sls_price / median_price AS price_ratio
FROM priced
WHERE sls_price > 3 * median_price OR 3 * sls_price < median_price
