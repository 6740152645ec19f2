-- Every data line with its fields, its first fault and its file's verdict.
WITH declared(feed, names, kinds) AS (
    VALUES
        ('crm_customer_info', 'cst_id cst_key cst_firstname cst_lastname cst_marital_status cst_gndr cst_create_date',
            'bigint text text text text text date'),
        ('crm_product_info', 'prd_id prd_key prd_nm prd_cost prd_line prd_start_dt prd_end_dt',
            'bigint text text int text timestamp timestamp'),
        ('crm_sales_details',
            'sls_ord_num sls_prd_key sls_cust_id sls_order_dt sls_ship_dt sls_due_dt sls_sales sls_quantity sls_price',
            'text text bigint int int int int int int'),
        ('erp_customer_location', 'cid cntry', 'text text'),
        ('erp_customer_data', 'cid bdate gen', 'text date text'),
        ('erp_product_categories', 'id cat subcat maintenance', 'text text text text')
),
lines AS (
    SELECT feed, file_name, line_no, raw_line, string_split(names, ' ') AS names, string_split(kinds, ' ') AS kinds,
        [nullif(field, '') FOR field IN string_split(raw_line, ',')] AS fields
    FROM feed_lines JOIN declared USING (feed)
    WHERE line_no <> 1 AND trim(raw_line, ' ') <> ''
),
cells AS (
    SELECT feed, file_name, line_no, unnest(names) AS name, unnest(kinds) AS kind, unnest(fields) AS field,
        generate_subscripts(names, 1) AS position
    FROM lines
),
faults AS (
    SELECT feed, file_name, line_no,
        arg_min(name, position) FILTER (field IS NOT NULL AND CASE kind
            WHEN 'int' THEN field SIMILAR TO '[+-]?[0-9]+' AND try_cast(field AS INT) IS NOT NULL
            WHEN 'bigint' THEN field SIMILAR TO '[+-]?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
            WHEN 'date' THEN length(field) = 10 AND try_cast(field AS DATE)::TEXT = field
            WHEN 'timestamp' THEN length(field) IN (10, 19)
                AND try_cast(field AS TIMESTAMP)::TEXT IN (field, field || ' 00:00:00')
            ELSE true
        END IS NOT TRUE) AS unfit,
        arg_min(name, position) FILTER (kind = 'text' AND length(field) > 50) AS too_wide
    FROM cells
    GROUP BY ALL
)
SELECT feed, file_name, raw_line, fields,
    CASE WHEN len(fields) <> len(names) THEN 'field_count' WHEN unfit IS NOT NULL THEN 'bad_value'
        WHEN too_wide IS NOT NULL THEN 'too_long' END AS reason,
    CASE reason WHEN 'bad_value' THEN unfit WHEN 'too_long' THEN too_wide END AS column_name,
    count(reason) OVER (PARTITION BY feed, file_name) > 10 AS file_refused
FROM lines JOIN faults USING (feed, file_name, line_no)
