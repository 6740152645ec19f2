SELECT raw.cst_id,
    raw.cst_firstname AS raw_cst_firstname, cst_firstname,
    raw.cst_lastname AS raw_cst_lastname, cst_lastname
FROM cleaned_customer_records
