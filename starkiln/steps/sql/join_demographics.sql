SELECT customer.* EXCLUDE (dwh_create_date), bdate, gen
FROM silver_customers AS customer LEFT JOIN silver_demographics ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
