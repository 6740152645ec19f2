SELECT prd_id, prd_key, prd_start_dt::DATE AS start_date, prd_end_dt::DATE AS feed_end_date,
    valid_to + 1 AS next_start_date,
    CASE
        WHEN start_date IS NULL THEN 'no_start'
        WHEN next_start_date = start_date THEN 'same_day'
        WHEN feed_end_date < start_date THEN 'end_before_start'
        WHEN valid_to IS NOT NULL AND (feed_end_date IS NULL OR feed_end_date > valid_to) THEN 'overlap'
        WHEN feed_end_date < valid_to THEN 'gap'
        WHEN valid_to IS NULL AND feed_end_date IS NOT NULL THEN 'retired_but_current'
    END AS issue
FROM validity_ranges
WHERE issue IS NOT NULL
