SELECT raw.prd_id, raw.prd_cost AS raw_prd_cost, prd_cost FROM cleaned_product_versions
