SELECT grouping(order_year, country, category)::INT AS rolled_up, order_year, country, category, count(*) AS n_lines,
    count(DISTINCT order_number) AS n_orders, count(DISTINCT customer_id) AS n_customers,
    coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (SELECT *, year(order_date)::INT AS order_year FROM star_join)
GROUP BY CUBE (order_year, country, category)
HAVING n_lines > 0
