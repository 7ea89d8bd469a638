-- The valid payment lines with their transaction ids.
SELECT row_number() OVER (ORDER BY load_date, file_name, line_num) AS transaction_id, *
FROM payment_lines
WHERE reason IS NULL
