SELECT *, lead(prd_start_dt::DATE - 1) OVER history AS valid_to
FROM crm_product_info
WINDOW history AS (
    PARTITION BY upper(rtrim(prd_key, ' '))
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
        prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST
)
