SELECT prd_id, raw.prd_key AS raw_prd_key, cat_id FROM cleaned_product_versions
