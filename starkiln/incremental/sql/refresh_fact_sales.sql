-- reads merged_raw_sales as crm_sales_details
SELECT * FROM fact_sales
