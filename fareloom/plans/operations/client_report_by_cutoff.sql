-- The client report over the days through each cutoff.
WITH client_rides AS (
    SELECT DISTINCT through, ride_id, client_phone_num AS phone_num, price_amt, ride_start_dt
    FROM fact_rides JOIN load_cutoffs ON load_date <= through
    WHERE client_phone_num IS NOT NULL
), cards AS (
    SELECT through, phone_num, replace(card_num, ' ', '') AS card_num, max(start_dt) AS start_dt
    FROM dim_clients JOIN load_cutoffs ON start_dt::DATE <= through
    GROUP BY ALL
), candidates AS (
    SELECT DISTINCT through, phone_num, transaction_amt
    FROM cards JOIN fact_payments USING (card_num)
    WHERE load_date <= through
), settled AS (
    SELECT r.*,
           max(transaction_amt) FILTER (price_amt IS NULL OR transaction_amt <= price_amt) AS paid
    FROM client_rides r LEFT JOIN candidates USING (through, phone_num)
    GROUP BY ALL
)
SELECT through, phone_num, count(*) AS rides_cnt,
       count(*) FILTER (ride_start_dt IS NULL) AS cancelled_cnt,
       sum(coalesce(paid, 0))::DECIMAL(18, 2) AS spent_amt,
       sum(if(paid IS NULL, price_amt, 0))::DECIMAL(18, 2) AS debt_amt, start_dt
FROM settled
JOIN (SELECT through, phone_num, max(start_dt) AS start_dt FROM cards GROUP BY ALL)
    USING (through, phone_num)
GROUP BY ALL
