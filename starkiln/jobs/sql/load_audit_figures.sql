-- What load_audit reports, apart from the run id and the durations.
-- reads loaded_customers as crm_customer_info
-- reads loaded_products as crm_product_info
-- reads csv_bulk_load as crm_sales_details
-- reads loaded_locations as erp_customer_location
-- reads loaded_demographics as erp_customer_data
-- reads loaded_categories as erp_product_categories
SELECT *, 'ok' AS status, NULL::TEXT AS error
FROM (
    SELECT step, 'bronze' AS layer, table_name, n_rows FROM bronze_sizes
    UNION ALL SELECT step + 6, 'silver', table_name, n_rows FROM silver_sizes
    UNION ALL SELECT 13, 'gold', 'dim_customers', count(*) FROM dim_customers
    UNION ALL SELECT 14, 'gold', 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 15, 'gold', 'fact_sales', count(*) FROM fact_sales
)
