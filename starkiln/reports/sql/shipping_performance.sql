WITH months AS (
    SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS n_lines,
        count(*) FILTER (shipping_date > due_date) AS n_late, list_sort(list((shipping_date - order_date)::INT)) AS days
    FROM star_join
    WHERE shipping_date >= order_date AND due_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (days), n_late / n_lines AS late_share, list_avg(days) AS avg_days,
    days[(n_lines * 50 + 99) // 100] AS p50_days, days[(n_lines * 95 + 99) // 100] AS p95_days
FROM months
