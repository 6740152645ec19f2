SELECT raw.sls_ord_num,
    raw.sls_order_dt AS raw_sls_order_dt, sls_order_dt,
    raw.sls_ship_dt AS raw_sls_ship_dt, sls_ship_dt,
    raw.sls_due_dt AS raw_sls_due_dt, sls_due_dt
FROM cleaned_sales_lines
