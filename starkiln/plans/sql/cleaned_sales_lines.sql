SELECT * REPLACE (
        if(sls_order_dt BETWEEN 1e7 AND 1e8, try_strptime(sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_order_dt,
        if(sls_ship_dt BETWEEN 1e7 AND 1e8, try_strptime(sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_ship_dt,
        if(sls_due_dt BETWEEN 1e7 AND 1e8, try_strptime(sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_due_dt,
        if(coalesce(sls_sales, 0) = 0, sls_quantity * abs(sls_price::BIGINT), sls_sales) AS sls_sales,
        if(coalesce(sls_price, 0) <= 0, sls_sales::BIGINT // nullif(sls_quantity, 0), sls_price) AS sls_price
    ),
    raw
FROM crm_sales_details AS raw
