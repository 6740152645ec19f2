WITH dropped AS (SELECT * FROM crm_customer_info EXCEPT ALL SELECT * FROM latest_per_key)
SELECT dropped.*,
    CASE
        WHEN dropped.cst_id IS NULL THEN 'null_id'
        WHEN dropped IS NOT DISTINCT FROM kept THEN 'exact_copy'
        WHEN dropped.cst_create_date IS NOT DISTINCT FROM kept.cst_create_date THEN 'lost_tie'
        ELSE 'superseded'
    END AS reason,
    kept.cst_create_date AS kept_create_date
FROM dropped LEFT JOIN latest_per_key AS kept ON kept.cst_id = dropped.cst_id
