WITH favourites AS (
    SELECT DISTINCT ON (customer_key) customer_key, category AS top_category
    FROM star_join
    WHERE category IS NOT NULL
    GROUP BY customer_key, category
    ORDER BY coalesce(sum(sales_amount), 0) DESC, category
)
SELECT customer_key, customer_id, country, count(DISTINCT order_number) AS n_orders,
    count(DISTINCT product_key) AS n_products, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date, coalesce(sum(sales_amount), 0) / nullif(n_orders, 0) AS avg_order_value,
    top_category
FROM dim_customers LEFT JOIN fact_sales USING (customer_key) LEFT JOIN favourites USING (customer_key)
GROUP BY customer_key, customer_id, country, top_category
