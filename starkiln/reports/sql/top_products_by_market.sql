WITH sold AS (
    SELECT country, year(order_date)::INT AS order_year, product_key, product_number, product_name,
        coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM star_join
    WHERE order_date IS NOT NULL AND product_key IS NOT NULL
    GROUP BY ALL
)
SELECT country, order_year,
    (row_number() OVER (PARTITION BY country, order_year ORDER BY sales_amount DESC, product_key))::INT AS sales_rank,
    * EXCLUDE (country, order_year)
FROM sold
QUALIFY sales_rank <= 10
