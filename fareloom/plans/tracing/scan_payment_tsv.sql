-- All payment lines, valid or not.
SELECT file_name, line_num, transaction_dt, nullif(card_num, '') AS card_num, transaction_amt,
       load_date, reason
FROM payment_lines
