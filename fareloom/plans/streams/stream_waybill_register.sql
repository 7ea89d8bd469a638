-- The latest delivery of each waybill number.
SELECT waybill_num, file_name, car_plate_num, driver_license_num, work_start_dt, work_end_dt,
       count(*) OVER (PARTITION BY waybill_num) AS delivery_cnt
FROM waybill_sheets
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY waybill_num ORDER BY modified_at DESC, file_name DESC, position DESC
) = 1
