-- Each order with its earliest END event.
SELECT o.ride_id, o.distance, o.price, e.car_plate_num AS plate_num, e.dt AS ride_end_dt
FROM rides o JOIN trimmed_events e ON e.ride = o.ride_id
WHERE e.event = 'END' AND e.dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.ride_id ORDER BY e.dt, e.car_plate_num) = 1
