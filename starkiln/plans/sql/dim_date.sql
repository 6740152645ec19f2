WITH years AS (SELECT DISTINCT year(unnest([sls_order_dt, sls_ship_dt, sls_due_dt])) AS number FROM silver_sales),
days AS (
    SELECT unnest(range(make_date(number, 1, 1), make_date(number + 1, 1, 1), INTERVAL 1 DAY))::DATE AS day FROM years
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS calendar_date, year(day)::INT AS year,
    quarter(day)::INT AS quarter, month(day)::INT AS month, date_trunc('month', day)::DATE AS month_start,
    isoyear(day)::INT AS iso_year, week(day)::INT AS iso_week, isodow(day)::INT AS iso_weekday,
    isodow(day) > 5 AS is_weekend
FROM days
