SELECT customer.* EXCLUDE (dwh_create_date), cntry
FROM silver_customers AS customer LEFT JOIN silver_locations ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
