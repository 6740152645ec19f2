WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM basket_items)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    n_both / n_a AS confidence_ab, n_both / n_b AS confidence_ba,
    n_both * (SELECT count(DISTINCT basket) FROM basket_items) / (n_a * n_b) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.n, b.n
HAVING n_both >= 5
