SELECT upper(rtrim(product_number, ' ')) AS prd_key, count(*) AS n_rows FROM dim_products GROUP BY ALL HAVING n_rows > 1
