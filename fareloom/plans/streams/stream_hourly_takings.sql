-- Each hour's payments, divided by whether they landed by the day that closed the hour.
WITH watermarks AS (
    SELECT load_date, max(max(transaction_dt)) OVER (ORDER BY load_date) - INTERVAL 2 HOUR AS mark
    FROM fact_payments
    GROUP BY load_date
), hours AS (
    SELECT hour_start, min(load_date) AS closed_on
    FROM (SELECT DISTINCT date_trunc('hour', transaction_dt) AS hour_start FROM fact_payments)
    LEFT JOIN watermarks ON mark >= hour_start + INTERVAL 1 HOUR
    GROUP BY hour_start
), judged AS (
    SELECT hour_start, closed_on, transaction_amt, coalesce(load_date > closed_on, false) AS late
    FROM fact_payments JOIN hours ON hour_start = date_trunc('hour', transaction_dt)
)
SELECT hour_start, closed_on, count(*) FILTER (NOT late) AS on_time_cnt,
       sum(if(late, 0, transaction_amt))::DECIMAL(18, 2) AS on_time_amt,
       count(*) FILTER (late) AS late_cnt,
       sum(if(late, transaction_amt, 0))::DECIMAL(18, 2) AS late_amt
FROM judged
GROUP BY ALL
