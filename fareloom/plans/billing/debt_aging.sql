-- The fares left open on 2024-01-19 when payments go to the oldest first.
WITH credits AS (
    SELECT card_num, greatest(sum(transaction_amt), 0) AS credit FROM fact_payments GROUP BY ALL
), charged AS (
    SELECT *, sum(price) OVER (PARTITION BY card_num ORDER BY ride_end_dt, ride_id)
                  - coalesce(credit, 0) AS owed
    FROM billable_rides LEFT JOIN credits USING (card_num)
)
SELECT ride_id, card_num, ride_end_dt, price, least(price, owed)::DECIMAL(12, 2) AS open_amt,
       DATE '2024-01-19' - ride_end_dt::DATE AS age_days,
       CASE WHEN age_days <= 7 THEN 'current' WHEN age_days <= 21 THEN 'late' ELSE 'old' END
           AS age_band
FROM charged
WHERE owed > 0
