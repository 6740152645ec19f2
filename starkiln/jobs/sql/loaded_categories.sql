SELECT fields[1] AS id, fields[2] AS cat, fields[3] AS subcat, fields[4] AS maintenance
FROM accepted_feed_lines
WHERE feed = 'erp_product_categories'
