-- Shifts begun with an expired licence or a retired car.
WITH shifts AS (
    SELECT DISTINCT waybill_num, driver_license_num, car_plate_num, work_start_dt
    FROM scan_waybill_xml
), records AS (
    SELECT *,
           (SELECT driver_valid_to FROM trimmed_driver_edits d
            WHERE d.driver_license_num = s.driver_license_num AND update_dt <= work_start_dt
            ORDER BY update_dt DESC, driver_valid_to DESC NULLS LAST LIMIT 1) AS driver_valid_to,
           (SELECT finished_flag = 'Y' AS retired FROM trimmed_car_edits
            WHERE plate_num = car_plate_num AND update_dt <= work_start_dt
            ORDER BY update_dt DESC, retired DESC NULLS LAST LIMIT 1) AS retired
    FROM shifts s
)
SELECT * EXCLUDE (retired),
       coalesce(driver_valid_to < work_start_dt::DATE, false) AS licence_expired,
       coalesce(retired, false) AS car_retired
FROM records
WHERE licence_expired OR car_retired
