SELECT * FROM crm_product_info ANTI JOIN crm_product_changes USING (prd_id)
UNION ALL
SELECT * FROM crm_product_changes WHERE prd_id IS NOT NULL
