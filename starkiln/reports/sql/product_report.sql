WITH loyal AS (
    SELECT product_key, customer_id, customer_id AS repeat_id
    FROM star_join
    GROUP BY product_key, customer_id
    HAVING count(DISTINCT order_number) > 1
)
SELECT product_key, product.product_number, product.category, count(DISTINCT order_number) AS n_orders,
    count(DISTINCT customer_id) AS n_customers, count(DISTINCT repeat_id) AS n_repeat_customers,
    count(DISTINCT date_trunc('month', order_date)) AS n_months, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount, max(order_date) AS last_order_date,
    if(sum(quantity) > 0, coalesce(sum(sales_amount), 0) / sum(quantity), NULL) AS avg_selling_price
FROM dim_products AS product LEFT JOIN star_join USING (product_key) LEFT JOIN loyal USING (product_key, customer_id)
GROUP BY product_key, product.product_number, product.category
