WITH sold AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month, sum(sales_amount) AS amount
    FROM star_join
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT category, unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM sold
    GROUP BY category
),
months AS (
    SELECT category, order_month, coalesce(sum(amount), 0)::BIGINT AS sales_amount
    FROM (SELECT * FROM sold UNION ALL BY NAME SELECT * FROM calendar)
    GROUP BY ALL
)
SELECT *,
    (sum(sales_amount) OVER (PARTITION BY category, year(order_month) ORDER BY order_month))::BIGINT AS year_to_date,
    avg(sales_amount) OVER (by_month ROWS 2 PRECEDING) AS moving_avg_3,
    lag(sales_amount, 12) OVER by_month AS previous_year,
    if(previous_year > 0, (sales_amount - previous_year) / previous_year, NULL) AS growth
FROM months
WINDOW by_month AS (PARTITION BY category ORDER BY order_month)
