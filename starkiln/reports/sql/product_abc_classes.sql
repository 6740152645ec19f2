WITH ranked AS (
    SELECT product_key, sum(sales_amount) AS amount, row_number() OVER best_first AS sales_rank,
        sum(sum(sales_amount)) OVER best_first AS up_to, sum(sum(sales_amount)) OVER () AS overall
    FROM fact_sales
    WHERE product_key IS NOT NULL
    GROUP BY product_key
    HAVING amount > 0
    WINDOW best_first AS (ORDER BY sum(sales_amount) DESC, product_key)
)
SELECT product_key, amount::BIGINT AS sales_amount, sales_rank, up_to / overall AS cumulative_share,
    CASE WHEN (up_to - amount) * 100 < overall * 80 THEN 'A' WHEN (up_to - amount) * 100 < overall * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
