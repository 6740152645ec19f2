SELECT sls_ord_num, raw.sls_sales AS raw_sls_sales, raw.sls_quantity AS raw_sls_quantity,
    raw.sls_price AS raw_sls_price, sls_price
FROM cleaned_sales_lines
