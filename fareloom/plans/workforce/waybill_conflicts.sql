-- Overlapping shifts on the same car or by the same driver.
WITH shifts AS (
    SELECT DISTINCT driver_license_num, car_plate_num, work_start_dt, work_end_dt
    FROM scan_waybill_xml
    WHERE driver_license_num IS NOT NULL AND work_end_dt > work_start_dt
), counted AS (
    SELECT *,
           (SELECT count(*) FROM shifts o
            WHERE o.car_plate_num = s.car_plate_num AND o.driver_license_num != s.driver_license_num
              AND o.work_start_dt < s.work_end_dt AND s.work_start_dt < o.work_end_dt
           ) AS same_car_cnt,
           (SELECT count(*) FROM shifts o
            WHERE o.car_plate_num != s.car_plate_num AND o.driver_license_num = s.driver_license_num
              AND o.work_start_dt < s.work_end_dt AND s.work_start_dt < o.work_end_dt
           ) AS same_driver_cnt
    FROM shifts s
)
SELECT * FROM counted WHERE same_car_cnt + same_driver_cnt > 0
