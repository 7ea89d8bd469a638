-- Rides over 85 km/h by elapsed time.
WITH speeding AS (
    SELECT driver_pers_num AS personnel_num, ride_id AS ride,
           max((distance_val * 3600)::DOUBLE / elapsed) AS speed
    FROM (SELECT *, date_sub('second', ride_start_dt, ride_end_dt) AS elapsed FROM fact_rides)
    WHERE driver_pers_num != 2147483647 AND elapsed >= 1 AND distance_val * 3600 > 85 * elapsed
    GROUP BY ALL
)
SELECT s.*, row_number() OVER (PARTITION BY personnel_num ORDER BY ride) - 1 AS violations_cnt,
       v.speed IS NOT NULL AS in_report
FROM speeding s LEFT JOIN rep_drivers_violations v USING (personnel_num, ride)
