SELECT product_key, product_number FROM dim_products
