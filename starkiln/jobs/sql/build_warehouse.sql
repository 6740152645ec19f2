-- reads loaded_customers as crm_customer_info
-- reads loaded_products as crm_product_info
-- reads csv_bulk_load as crm_sales_details
-- reads loaded_locations as erp_customer_location
-- reads loaded_demographics as erp_customer_data
-- reads loaded_categories as erp_product_categories
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, sls_price,
    customer_id, country, new_gen, birthdate, product_number, category, product_cost
FROM star_join
