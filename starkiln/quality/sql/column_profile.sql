-- The columns are taken from the rows, so this holds for tables that have any.
WITH records(table_name, cells) AS (
    SELECT 'crm_customer_info', to_json(record) FROM crm_customer_info AS record
    UNION ALL SELECT 'crm_product_info', to_json(record) FROM crm_product_info AS record
    UNION ALL SELECT 'crm_sales_details', to_json(record) FROM crm_sales_details AS record
    UNION ALL SELECT 'erp_customer_location', to_json(record) FROM erp_customer_location AS record
    UNION ALL SELECT 'erp_customer_data', to_json(record) FROM erp_customer_data AS record
    UNION ALL SELECT 'erp_product_categories', to_json(record) FROM erp_product_categories AS record
),
entries AS (SELECT table_name, unnest(map_entries(cells::MAP(TEXT, TEXT)), recursive := true) FROM records),
cells AS (
    SELECT table_name, key AS column_name, value,
        key SIMILAR TO 'cst_id|prd_id|prd_cost|sls_(cust_id|.*_dt|sales|quantity|price)' AS is_number,
        NOT is_number AND key NOT SIMILAR TO '.*(date|_dt)' AS is_text
    FROM entries
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
    count(DISTINCT value) AS n_distinct,
    if(is_number, min(try_cast(value AS BIGINT))::TEXT, min(value)) AS min_value,
    if(is_number, max(try_cast(value AS BIGINT))::TEXT, max(value)) AS max_value,
    if(is_text, count(*) FILTER (value SIMILAR TO ' *'), NULL) AS n_blank,
    if(is_text, count(*) FILTER (value NOT SIMILAR TO ' *' AND (value LIKE ' %' OR value LIKE '% ')), NULL) AS n_padded,
    if(is_text, max(length(value))::INT, NULL) AS max_length
FROM cells
GROUP BY table_name, column_name, is_number, is_text
