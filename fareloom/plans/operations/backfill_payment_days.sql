-- Each day's range of ids when the ledger's days are numbered first.
WITH totals AS (
    SELECT load_date, count(*) AS payment_cnt, sum(transaction_amt)::DECIMAL(18, 2) AS amount,
           (SELECT min(id_load) FROM work_load_check WHERE date_load = load_date) AS id_load
    FROM fact_payments
    GROUP BY load_date
)
SELECT load_date, id_load IS NULL AS backfilled,
       (sum(payment_cnt) OVER loads - payment_cnt + 1)::BIGINT AS first_id,
       (sum(payment_cnt) OVER loads)::BIGINT AS last_id, payment_cnt, amount
FROM totals
WINDOW loads AS (ORDER BY id_load, load_date)
