WITH strangers AS (
    SELECT sls_cust_id AS customer_id, count(*) AS n_lines, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM silver_sales ANTI JOIN silver_customers ON cst_id = sls_cust_id
    WHERE sls_cust_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, -row_number() OVER (ORDER BY customer_id) AS customer_key, cst_id IS NOT NULL AS resolved,
    cst_firstname AS first_name, cst_lastname AS last_name, coalesce(cst_marital_status, 'n/a') AS marital_status,
    cst_create_date AS create_date, n_lines, sales_amount
FROM strangers LEFT JOIN full_refresh ON cst_id = customer_id
