-- Orders with their closing events.
SELECT ride_id, event, car_plate_num, ride_end_dt,
       * EXCLUDE (closing_id, ride_id, event, car_plate_num, ride_end_dt)
FROM finished_rides
