SELECT * FROM crm_sales_details ANTI JOIN crm_sales_changes USING (sls_ord_num)
UNION ALL
SELECT * FROM crm_sales_changes WHERE sls_ord_num IS NOT NULL
