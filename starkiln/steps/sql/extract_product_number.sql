SELECT raw.prd_id, raw.prd_key AS raw_prd_key, prd_key FROM cleaned_product_versions
