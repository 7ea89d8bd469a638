-- Ended and cancelled rides with their driver.
SELECT ride_id, point_from_txt, point_to_txt, distance_val, price_amt, client_phone_num,
       driver_pers_num, car_plate_num, ride_arrival_dt, ride_start_dt, ride_end_dt, load_date
FROM rides_on_shift
