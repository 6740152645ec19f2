WITH numbers(source, spelling) AS (
    SELECT 'crm', cst_key FROM silver_customers
    UNION ALL SELECT 'demographics', cid FROM silver_demographics
    UNION ALL SELECT 'locations', cid FROM silver_locations
)
SELECT upper(rtrim(spelling, ' ')) AS customer_number, count(*) FILTER (source = 'crm') AS n_crm,
    count(*) FILTER (source = 'demographics') AS n_demographics, count(*) FILTER (source = 'locations') AS n_locations
FROM numbers
WHERE spelling IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT source) < 3
