SELECT feed, file_name, fields FROM checked_feed_lines WHERE reason IS NULL AND NOT file_refused
