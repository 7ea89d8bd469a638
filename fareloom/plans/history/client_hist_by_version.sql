-- Rides and fares within each client version, with running totals.
WITH client_rides AS (
    SELECT DISTINCT ride_id, client_phone_num, price_amt, ride_start_dt, order_dt
    FROM rides_on_shift
), tallies AS (
    SELECT phone_num, start_dt, card_num, end_dt, count(ride_id) AS rides_cnt,
           count(ride_id) - count(ride_start_dt) AS cancelled_cnt,
           coalesce(sum(price_amt) FILTER (ride_start_dt IS NOT NULL), 0)::DECIMAL(18, 2)
               AS fare_amt
    FROM dim_clients
    LEFT JOIN client_rides
        ON client_phone_num = phone_num
       AND order_dt BETWEEN start_dt AND coalesce(end_dt, 'infinity')
    WHERE coalesce(end_dt >= start_dt, true)
    GROUP BY ALL
)
SELECT *, (sum(rides_cnt) OVER history)::BIGINT AS total_rides,
       (sum(fare_amt) OVER history)::DECIMAL(18, 2) AS total_fare
FROM tallies
WINDOW history AS (PARTITION BY phone_num ORDER BY start_dt)
