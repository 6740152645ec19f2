WITH visits AS (
    SELECT DISTINCT sls_cust_id AS buyer, sls_order_dt AS visit,
        min(sls_order_dt) OVER (PARTITION BY sls_cust_id) AS debut
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
)
SELECT order_date, count(*) FILTER (visit = order_date) AS n_customers, count(*) FILTER (debut = order_date) AS n_new,
    count(DISTINCT buyer) FILTER (visit > order_date - 30) AS active_30, count(DISTINCT buyer) AS active_365
FROM (SELECT DISTINCT visit AS order_date FROM visits) JOIN visits ON visit BETWEEN order_date - 364 AND order_date
GROUP BY ALL
