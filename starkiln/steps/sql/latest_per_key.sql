SELECT DISTINCT ON (cst_id) *
FROM crm_customer_info
WHERE cst_id IS NOT NULL
ORDER BY cst_create_date DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
