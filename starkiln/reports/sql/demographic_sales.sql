WITH aged AS (
    SELECT *,
        year(order_date) - year(birthdate) - (strftime(order_date, '%m%d') < strftime(birthdate, '%m%d'))::INT AS years
    FROM star_join
),
cells AS (
    SELECT product_line, if(years >= 0, years // 10 * 10, NULL)::INT AS age_band, new_gen, marital_status,
        count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM aged
    GROUP BY ALL
)
SELECT *, sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY product_line), 0) AS share_of_line FROM cells
