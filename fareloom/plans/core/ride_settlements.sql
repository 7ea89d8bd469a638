-- Each ride of a phone with the largest eligible payment on any card that the phone has had.
WITH client_rides AS (
    SELECT DISTINCT ride_id, client_phone_num AS phone_num, price_amt, ride_start_dt
    FROM fact_rides
    WHERE client_phone_num IS NOT NULL
), candidates AS (
    SELECT DISTINCT c.phone_num, p.transaction_amt
    FROM (SELECT DISTINCT phone_num, card_num FROM dim_clients) c
    JOIN fact_payments p ON p.card_num = replace(c.card_num, ' ', '')
)
SELECT r.*, max(transaction_amt) FILTER (price_amt IS NULL OR transaction_amt <= price_amt) AS paid
FROM client_rides r
LEFT JOIN candidates USING (phone_num)
GROUP BY ALL
