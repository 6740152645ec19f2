SELECT fields[1] AS cid, fields[2]::DATE AS bdate, fields[3] AS gen
FROM accepted_feed_lines
WHERE feed = 'erp_customer_data'
