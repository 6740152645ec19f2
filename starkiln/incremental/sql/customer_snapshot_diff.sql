WITH pairs AS (
    SELECT if(later.cst_id IS NULL, earlier, later) AS shown,
        CASE WHEN earlier.cst_id IS NULL THEN 'insert' WHEN later.cst_id IS NULL THEN 'delete' ELSE 'update' END
            AS change_type,
        concat_ws(',',
            if(earlier.cst_key IS DISTINCT FROM later.cst_key, 'cst_key', NULL),
            if(earlier.cst_firstname IS DISTINCT FROM later.cst_firstname, 'cst_firstname', NULL),
            if(earlier.cst_lastname IS DISTINCT FROM later.cst_lastname, 'cst_lastname', NULL),
            if(earlier.cst_marital_status IS DISTINCT FROM later.cst_marital_status, 'cst_marital_status', NULL),
            if(earlier.cst_gndr IS DISTINCT FROM later.cst_gndr, 'cst_gndr', NULL),
            if(earlier.cst_create_date IS DISTINCT FROM later.cst_create_date, 'cst_create_date', NULL)
        ) AS differing
    FROM silver_customers AS earlier FULL JOIN full_refresh AS later ON earlier.cst_id = later.cst_id
)
SELECT shown.* EXCLUDE (dwh_create_date), change_type, if(change_type = 'update', differing, NULL) AS changed_columns
FROM pairs
WHERE differing <> ''
