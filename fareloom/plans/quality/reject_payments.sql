-- Invalid payment lines.
SELECT file_name, line_num, raw_line, reason, load_date FROM payment_lines WHERE reason IS NOT NULL
