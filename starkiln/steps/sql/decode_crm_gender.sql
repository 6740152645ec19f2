SELECT raw.cst_id, raw.cst_gndr AS raw_cst_gndr, cst_gndr FROM cleaned_customer_records
