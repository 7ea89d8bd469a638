-- The first 30 raw events.
SELECT * FROM movement ORDER BY ride, dt, event, car_plate_num LIMIT 30
