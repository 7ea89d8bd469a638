-- Completed rides over 85 km/h by elapsed time.
SELECT ride_id, plate_num AS car_plate_num, begin_dt, end_dt,
       (distance * 3600)::DOUBLE / elapsed AS speed
FROM (
    SELECT *, date_sub('second', begin_dt, end_dt) AS elapsed
    FROM completed_rides JOIN ride_event_times USING (ride_id)
)
WHERE elapsed >= 1 AND distance * 3600 > 85 * elapsed
