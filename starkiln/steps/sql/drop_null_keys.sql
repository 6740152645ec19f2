SELECT * FROM crm_customer_info WHERE cst_id IS NOT NULL
