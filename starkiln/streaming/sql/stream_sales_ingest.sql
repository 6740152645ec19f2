-- reads loaded_sales_files as crm_sales_details
SELECT * EXCLUDE (raw) FROM cleaned_sales_lines
