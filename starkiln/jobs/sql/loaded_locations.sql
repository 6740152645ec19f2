SELECT fields[1] AS cid, fields[2] AS cntry FROM accepted_feed_lines WHERE feed = 'erp_customer_location'
