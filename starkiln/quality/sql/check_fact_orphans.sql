SELECT * FROM star_join WHERE product_key IS NULL
