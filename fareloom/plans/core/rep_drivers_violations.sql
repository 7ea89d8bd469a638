-- Rides over 85 km/h by the minute field of their duration.
WITH timed AS (
    SELECT *, date_sub('minute', ride_start_dt, ride_end_dt) % 60 AS minute_field
    FROM fact_rides
    WHERE driver_pers_num != 2147483647
)
SELECT driver_pers_num AS personnel_num, ride_id AS ride,
       max((distance_val * 60)::DOUBLE / minute_field) AS speed,
       row_number() OVER (PARTITION BY driver_pers_num ORDER BY ride_id) - 1 AS violations_cnt
FROM timed
WHERE minute_field > 0 AND distance_val * 60 > 85 * minute_field
GROUP BY driver_pers_num, ride_id
