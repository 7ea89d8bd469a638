-- The valid payment lines.
SELECT file_name, line_num, transaction_dt, card_num, transaction_amt, load_date
FROM payment_lines
WHERE reason IS NULL
