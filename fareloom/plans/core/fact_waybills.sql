-- Shifts, each booked to the first version of its driver.
SELECT waybill_num, first_pers_num AS driver_pers_num, car_plate_num, work_start_dt, work_end_dt,
       issue_dt, load_date
FROM waybill_drivers
