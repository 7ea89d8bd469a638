-- Finished rides without an arrival, or without a waybill that had landed in time.
SELECT ride_id, event, car_plate_num, ride_arrival_dt, ride_end_dt,
       if(ride_arrival_dt IS NULL, 'no_arrival', 'no_waybill') AS reason, load_date
FROM finished_rides r
WHERE NOT EXISTS (
    SELECT 1 FROM scan_waybill_xml w
    WHERE w.car_plate_num = r.car_plate_num AND w.load_date <= r.load_date
      AND r.ride_arrival_dt BETWEEN w.work_start_dt AND w.work_end_dt
)
