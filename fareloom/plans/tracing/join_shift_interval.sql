-- Ride facts with their waybill.
SELECT ride_id, car_plate_num, ride_arrival_dt, waybill_num, work_start_dt, driver_pers_num
FROM rides_on_shift
