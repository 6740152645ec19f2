SELECT feed, file_name, raw_line, reason, column_name, file_refused FROM checked_feed_lines WHERE reason IS NOT NULL
