-- Payments within a minute of the one before on the same card and amount.
SELECT transaction_id, card_num, transaction_amt, transaction_dt,
       lag(transaction_id) OVER repeats AS previous_id,
       date_sub('second', lag(transaction_dt) OVER repeats, transaction_dt) AS gap_s,
       if(gap_s = 0 AND lag(file_name) OVER repeats != file_name, 'resent', 'charged_again') AS kind
FROM numbered_payment_lines
WHERE transaction_amt > 0
WINDOW repeats AS (PARTITION BY card_num, transaction_amt ORDER BY transaction_dt, transaction_id)
QUALIFY gap_s <= 60
