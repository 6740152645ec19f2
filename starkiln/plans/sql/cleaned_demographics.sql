SELECT regexp_replace(cid, '^NAS', '', 'i') AS cid,
    if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate,
    CASE upper(trim(gen, ' '))
        WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a'
    END AS gen,
    raw
FROM erp_customer_data AS raw
