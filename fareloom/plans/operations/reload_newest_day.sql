-- Ride facts per day as known at midnight, and after 2024-01-15 is reloaded with all events.
WITH seen AS (
    SELECT * FROM trimmed_events WHERE dt < TIMESTAMP '2024-01-16'
), arrivals AS (
    SELECT ride, min(dt) AS arrival FROM seen WHERE event = 'READY' GROUP BY ALL
), at_midnight AS (
    SELECT o.dt::DATE AS load_date, o.price
    FROM seen e JOIN arrivals USING (ride) JOIN rides o ON o.ride_id = ride
    WHERE e.event IN ('END', 'CANCEL') AND o.dt < TIMESTAMP '2024-01-16' AND EXISTS (
        SELECT 1 FROM fact_waybills w
        WHERE w.car_plate_num = e.car_plate_num AND w.load_date <= o.dt::DATE
          AND arrival BETWEEN w.work_start_dt AND w.work_end_dt
    )
), states AS (
    SELECT *, true AS is_old FROM at_midnight
    UNION ALL SELECT *, false FROM at_midnight WHERE load_date < DATE '2024-01-15'
    UNION ALL SELECT load_date, price_amt, false FROM fact_rides WHERE load_date = DATE '2024-01-15'
)
SELECT load_date, count(*) FILTER (is_old) AS rows_before,
       count(*) FILTER (NOT is_old) AS rows_after,
       coalesce(sum(price) FILTER (is_old), 0)::DECIMAL(18, 2) AS price_before,
       coalesce(sum(price) FILTER (NOT is_old), 0)::DECIMAL(18, 2) AS price_after
FROM states
GROUP BY ALL
