WITH daily AS (
    SELECT DISTINCT ON (cst_id, cst_create_date) *,
        [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS attributes
    FROM cleaned_customer_records
    WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
    ORDER BY raw.cst_key DESC NULLS LAST, raw.cst_firstname DESC NULLS LAST, raw.cst_lastname DESC NULLS LAST,
        raw.cst_marital_status DESC NULLS LAST, raw.cst_gndr DESC NULLS LAST
),
changes AS (
    SELECT * FROM daily
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT cst_id, (row_number() OVER by_date)::INT AS version_no, cst_key, cst_firstname, cst_lastname,
    cst_marital_status, cst_gndr, cst_create_date AS valid_from, lead(cst_create_date - 1) OVER by_date AS valid_to
FROM changes
WINDOW by_date AS (PARTITION BY cst_id ORDER BY cst_create_date)
