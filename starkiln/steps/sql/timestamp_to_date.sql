SELECT raw.prd_id, raw.prd_start_dt AS raw_prd_start_dt, prd_start_dt FROM cleaned_product_versions
