SELECT table_name,
    (SELECT count(DISTINCT file_name) FROM feed_lines WHERE feed = table_name) AS n_files,
    count(DISTINCT file_name) FILTER (file_refused) AS n_refused_files,
    count(raw_line) AS n_lines,
    count(reason) AS n_bad,
    count(*) FILTER (reason IS NULL AND file_refused) AS n_withheld,
    count(*) FILTER (reason IS NULL AND NOT file_refused) AS n_rows,
    coalesce(sum(len(fields) - list_count(fields)) FILTER (reason IS NULL AND NOT file_refused), 0)::BIGINT
        AS n_null_cells
FROM bronze_sizes LEFT JOIN checked_feed_lines ON feed = table_name
GROUP BY table_name
