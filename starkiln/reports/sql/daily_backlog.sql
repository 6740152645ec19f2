WITH open_days AS (
    SELECT unnest(range(sls_order_dt, sls_ship_dt, INTERVAL 1 DAY))::DATE AS snapshot_date, sls_sales, sls_due_dt
    FROM silver_sales
    WHERE sls_ship_dt > sls_order_dt
)
SELECT snapshot_date, count(*) AS open_lines, coalesce(sum(sls_sales), 0)::BIGINT AS open_amount,
    count(*) FILTER (sls_due_dt < snapshot_date) AS overdue_lines
FROM open_days
GROUP BY ALL
