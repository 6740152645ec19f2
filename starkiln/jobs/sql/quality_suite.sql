WITH figures(check_no, check_name, table_name, expected, actual) AS (
    SELECT 1, 'sales_row_parity', 'silver_sales', (SELECT count(*) FROM crm_sales_details), count(*) FROM silver_sales
    UNION ALL
    SELECT 2, 'location_row_parity', 'silver_locations', (SELECT count(*) FROM erp_customer_location), count(*)
    FROM silver_locations
    UNION ALL
    SELECT 3, 'customer_id_not_null', 'silver_customers', 0, count(*) - count(cst_id) FROM silver_customers
    UNION ALL
    SELECT 4, 'order_number_not_null', 'silver_sales', 0, count(*) - count(sls_ord_num) FROM silver_sales
    UNION ALL
    SELECT 5, 'marital_domain', 'silver_customers', 0,
        count(*) FILTER (cst_marital_status NOT IN ('Single', 'Married', 'n/a'))
    FROM silver_customers
    UNION ALL
    SELECT 6, 'gender_domain', 'silver_customers', 0, count(*) FILTER (cst_gndr NOT IN ('Female', 'Male', 'n/a'))
    FROM silver_customers
    UNION ALL
    SELECT 7, 'sales_reconciliation', 'silver_sales', sum(raw.sls_sales)::BIGINT, sum(sls_sales)::BIGINT
    FROM cleaned_sales_lines
)
SELECT *, (expected = actual) IS TRUE AS passed,
    coalesce(bool_and(passed) OVER (ORDER BY check_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
        AS reached
FROM figures
