SELECT table_name, n_rows FROM bronze_sizes UNION ALL SELECT table_name, n_rows FROM silver_sizes
