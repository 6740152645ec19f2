-- reads crm_customer_next as crm_customer_info
SELECT customer_key, customer_id, last_name, count(*) AS n_lines, count(DISTINCT product_key) AS n_products,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM star_join
GROUP BY ALL
