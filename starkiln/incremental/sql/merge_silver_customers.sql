WITH winners AS (
    SELECT changed.cst_id
    FROM customer_snapshot_diff AS changed LEFT JOIN silver_customers AS stored USING (cst_id)
    WHERE change_type <> 'delete'
        AND coalesce(changed.cst_create_date, '-infinity') >= coalesce(stored.cst_create_date, '-infinity')
)
SELECT * FROM full_refresh SEMI JOIN winners USING (cst_id)
UNION ALL
SELECT * FROM silver_customers ANTI JOIN winners USING (cst_id)
