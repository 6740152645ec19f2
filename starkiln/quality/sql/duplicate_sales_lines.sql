WITH copies AS (
    SELECT raw, coalesce(sls_sales, 0) AS amount, count(*) AS n_copies FROM cleaned_sales_lines GROUP BY ALL
)
SELECT raw.*, n_copies, (n_copies - 1) * amount AS excess_sales FROM copies WHERE n_copies > 1
