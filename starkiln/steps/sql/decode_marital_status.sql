SELECT raw.cst_id, raw.cst_marital_status AS raw_cst_marital_status, cst_marital_status FROM cleaned_customer_records
