SELECT translate(cid, '-', '') AS cid,
    CASE upper(trim(coalesce(cntry, ''), ' '))
        WHEN 'DE' THEN 'Germany' WHEN 'US' THEN 'United States' WHEN 'USA' THEN 'United States' WHEN '' THEN 'n/a'
        ELSE trim(cntry, ' ')
    END AS cntry,
    raw
FROM erp_customer_location AS raw
