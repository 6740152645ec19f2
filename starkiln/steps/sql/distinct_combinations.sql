SELECT DISTINCT category, subcategory, product_line FROM dim_products
