SELECT table_name, TIMESTAMP '2025-01-01' AS dwh_create_date, n_rows FROM silver_sizes WHERE n_rows > 0
