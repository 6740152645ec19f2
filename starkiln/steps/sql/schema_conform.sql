SELECT *,
    CASE WHEN length(prd_key) > 50 THEN 'prd_key' WHEN length(prd_nm) > 50 THEN 'prd_nm'
        WHEN length(prd_line) > 50 THEN 'prd_line' END AS too_wide
FROM crm_product_info
