WITH buyers AS (
    SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INT AS recency_days, count(*) AS n_orders,
        sum(sales_amount)::BIGINT AS sales_amount
    FROM order_summary
    WHERE customer_id IS NOT NULL AND order_date < DATE '2025-01-01'
    GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
