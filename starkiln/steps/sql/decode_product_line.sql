SELECT raw.prd_id, raw.prd_line AS raw_prd_line, prd_line FROM cleaned_product_versions
