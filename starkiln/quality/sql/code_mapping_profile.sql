WITH spellings(column_name, raw_value, label) AS (
    SELECT 'cst_marital_status', raw_cst_marital_status, cst_marital_status FROM decode_marital_status
    UNION ALL SELECT 'cst_gndr', raw_cst_gndr, cst_gndr FROM decode_crm_gender
    UNION ALL SELECT 'prd_line', raw_prd_line, prd_line FROM decode_product_line
    UNION ALL SELECT 'cntry', raw_cntry, cntry FROM normalize_country
    UNION ALL SELECT 'gen', raw_gen, gen FROM decode_erp_gender
)
SELECT *, count(*) AS n_rows FROM spellings GROUP BY ALL
