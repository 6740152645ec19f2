WITH RECURSIVE overall AS (SELECT count(DISTINCT basket) AS n FROM basket_items),
grown(members, baskets) AS (
    SELECT [item], list(basket) FROM basket_items GROUP BY item
    UNION ALL
    SELECT list_append(members, item), list(basket)
    FROM (SELECT members, unnest(baskets) AS basket FROM grown) JOIN basket_items USING (basket)
    WHERE item > members[-1]
    GROUP BY members, item
    HAVING count(*) >= 10 AND count(*) * 1000 >= (SELECT n FROM overall)
)
SELECT array_to_string(members, '|') AS products, len(members)::INT AS set_size, len(baskets) AS n_orders,
    n_orders / (SELECT n FROM overall) AS support
FROM grown
WHERE set_size > 1
