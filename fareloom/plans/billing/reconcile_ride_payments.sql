-- The k-th ride of a card and amount beside its k-th payment.
WITH charges AS (
    SELECT *, price AS amount,
           row_number() OVER (PARTITION BY card_num, price ORDER BY ride_end_dt, ride_id) AS turn
    FROM billable_rides
), receipts AS (
    SELECT *, transaction_amt AS amount, row_number() OVER (
               PARTITION BY card_num, transaction_amt ORDER BY transaction_dt, transaction_id
           ) AS turn
    FROM fact_payments
)
SELECT card_num, amount, ride_id, ride_end_dt, transaction_id, transaction_dt,
       CASE WHEN transaction_id IS NULL THEN 'unpaid'
            WHEN ride_id IS NULL THEN 'unexplained'
            ELSE 'matched'
       END AS status
FROM charges FULL JOIN receipts USING (card_num, amount, turn)
