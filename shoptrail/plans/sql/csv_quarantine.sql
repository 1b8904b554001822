SELECT file_name, line_no, feed, line_text, reason, bad_field FROM {{delivered_fields}} WHERE reason IS NOT NULL
