WITH feeds AS (
    SELECT step, table_name, n_rows AS old_rows, count(raw_line) - count(reason) AS new_rows,
        min(file_name) FILTER (file_refused) AS refused_file
    FROM bronze_sizes LEFT JOIN checked_feed_lines ON feed = table_name
    GROUP BY ALL
),
stopped AS (SELECT *, min(step) FILTER (refused_file IS NOT NULL) OVER () AS failing_step FROM feeds)
SELECT step, table_name,
    CASE WHEN step = failing_step THEN 'failed' WHEN step > failing_step THEN 'skipped' ELSE 'loaded' END AS status,
    if(status = 'loaded', new_rows, old_rows) AS n_rows,
    if(status = 'failed', refused_file, NULL) AS failed_file,
    'file ' || failed_file || ' of feed ' || table_name || ' has more than 10 bad lines' AS error
FROM stopped
