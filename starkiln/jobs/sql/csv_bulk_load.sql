SELECT * EXCLUDE (file_name) FROM loaded_sales_files
