SELECT * EXCLUDE (raw) FROM (SELECT DISTINCT * FROM cleaned_sales_lines)
