SELECT prd_id, translate(prd_key[:5], '-', '_') AS cat_id, prd_key[7:] AS prd_key, prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    CASE upper(trim(prd_line, ' '))
        WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a'
    END AS prd_line,
    prd_start_dt::DATE AS prd_start_dt, valid_to AS prd_end_dt, raw
FROM validity_ranges AS raw
