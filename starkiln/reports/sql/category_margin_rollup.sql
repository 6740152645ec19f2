WITH levels AS (
    SELECT (3 - bit_count(grouping(category, subcategory, product_number)))::INT AS depth, category, subcategory,
        product_number, sum(sales_amount)::BIGINT AS sales_amount, sum(quantity::BIGINT * product_cost)::BIGINT AS cost
    FROM star_join
    WHERE product_key IS NOT NULL AND sales_amount IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ROLLUP (category, subcategory, product_number)
    HAVING count(*) > 0
)
SELECT child.*, child.sales_amount - child.cost AS margin,
    child.sales_amount / nullif(parent.sales_amount, 0) AS share_of_parent
FROM levels AS child
LEFT JOIN levels AS parent ON parent.depth = child.depth - 1
    AND parent.category IS NOT DISTINCT FROM if(child.depth > 1, child.category, NULL)
    AND parent.subcategory IS NOT DISTINCT FROM if(child.depth > 2, child.subcategory, NULL)
