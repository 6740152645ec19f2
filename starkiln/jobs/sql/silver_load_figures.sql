-- What load_silver reports, apart from the durations.
SELECT step, silver.table_name, bronze.n_rows AS bronze_rows, silver.n_rows AS silver_rows, n_null_cells,
    (SELECT count(*) FROM quality_suite AS checks WHERE checks.table_name = silver.table_name AND NOT passed)
        AS failed_checks,
    if(silver.n_rows > 0, TIMESTAMP '2025-01-01', NULL) AS dwh_create_date
FROM silver_sizes AS silver JOIN bronze_sizes AS bronze USING (step)
