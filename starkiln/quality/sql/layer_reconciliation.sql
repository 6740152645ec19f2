WITH cleaned AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS n_lines,
        coalesce(sum(raw.sls_sales), 0)::BIGINT AS bronze_amount,
        count(*) FILTER (coalesce(raw.sls_sales, 0) = 0) AS n_repaired,
        coalesce(sum(sls_sales) FILTER (coalesce(raw.sls_sales, 0) = 0), 0)::BIGINT AS repaired_amount,
        coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount
    FROM cleaned_sales_lines
    GROUP BY ALL
),
joined AS (
    SELECT date_trunc('month', order_date)::DATE AS fact_month, count(*) AS gold_rows,
        coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount
    FROM fact_sales
    GROUP BY ALL
)
SELECT cleaned.*, gold_rows, gold_amount - silver_amount AS fanout_amount, gold_amount
FROM cleaned JOIN joined ON order_month IS NOT DISTINCT FROM fact_month
