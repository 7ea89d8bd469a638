-- Rejected rides with the first waybill to land that covers their arrival.
SELECT r.ride_id, r.car_plate_num, r.ride_end_dt, r.distance_val, r.price_amt, r.load_date,
       w.waybill_num, w.driver_pers_num, w.load_date AS recovered_on
FROM finished_rides r
ANTI JOIN rides_on_shift USING (closing_id)
JOIN fact_waybills w
    ON w.car_plate_num = r.car_plate_num
   AND r.ride_arrival_dt BETWEEN w.work_start_dt AND w.work_end_dt
QUALIFY row_number() OVER (
    PARTITION BY r.closing_id
    ORDER BY w.load_date, w.work_start_dt, w.waybill_num, w.driver_pers_num
) = 1
