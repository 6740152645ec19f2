WITH counts(step, table_name, n_rows, n_null_cells) AS (
    SELECT 1, 'silver_customers', count(*), 8 * count(*) - sum(list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM silver_customers
    UNION ALL
    SELECT 2, 'silver_products', count(*), 9 * count(*) - sum(list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM silver_products
    UNION ALL
    SELECT 3, 'silver_sales', count(*), 10 * count(*) - sum(list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM silver_sales
    UNION ALL
    SELECT 4, 'silver_locations', count(*), 3 * count(*) - sum(list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM silver_locations
    UNION ALL
    SELECT 5, 'silver_demographics', count(*), 4 * count(*) - sum(list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM silver_demographics
    UNION ALL
    SELECT 6, 'silver_categories', count(*), 5 * count(*) - sum(list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM silver_categories
)
SELECT * REPLACE (coalesce(n_null_cells, 0)::BIGINT AS n_null_cells) FROM counts
