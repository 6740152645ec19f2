SELECT * EXCLUDE (dwh_create_date),
    concat_ws(',',
        if(sls_ord_num IS NULL OR sls_prd_key IS NULL OR sls_cust_id IS NULL, 'missing_key', NULL),
        if(sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL, 'missing_date', NULL),
        if(sls_ship_dt < sls_order_dt OR sls_due_dt < sls_order_dt, 'date_order', NULL),
        if(least(coalesce(sls_sales, 0), coalesce(sls_quantity, 0), coalesce(sls_price, 0)) <= 0, 'bad_measure', NULL),
        if(sls_sales <> sls_quantity * sls_price, 'amount_mismatch', NULL)
    ) AS rules
FROM silver_sales
WHERE rules <> ''
