-- Each finished ride with the earliest waybill that covers its arrival and had landed in time.
SELECT r.*, w.work_start_dt, w.waybill_num, w.driver_pers_num
FROM finished_rides r
JOIN fact_waybills w
    ON w.car_plate_num = r.car_plate_num AND w.load_date <= r.load_date
   AND r.ride_arrival_dt BETWEEN w.work_start_dt AND w.work_end_dt
QUALIFY row_number() OVER (
    PARTITION BY closing_id ORDER BY w.work_start_dt, w.waybill_num, w.driver_pers_num
) = 1
