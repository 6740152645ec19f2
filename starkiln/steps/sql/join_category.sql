SELECT product.* EXCLUDE (dwh_create_date), cat, subcat, maintenance
FROM silver_products AS product LEFT JOIN silver_categories ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
