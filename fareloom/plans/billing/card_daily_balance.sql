-- Charges, payments and the running balance per card and day.
WITH entries AS (
    SELECT card_num, ride_end_dt::DATE AS balance_date, price AS charged, 0 AS paid
    FROM billable_rides
    UNION ALL
    SELECT card_num, transaction_dt::DATE, 0, transaction_amt FROM fact_payments
)
SELECT card_num, balance_date, sum(charged)::DECIMAL(18, 2) AS charged_amt,
       sum(paid)::DECIMAL(18, 2) AS paid_amt,
       (sum(sum(paid - charged)) OVER (PARTITION BY card_num ORDER BY balance_date))::DECIMAL(18, 2)
           AS balance_amt
FROM entries
GROUP BY card_num, balance_date
