-- reads latest_per_key as crm_customer_info
SELECT * EXCLUDE (raw), TIMESTAMP '2025-01-01' AS dwh_create_date FROM cleaned_customer_records
