-- Days with source data and no ledger entry.
WITH dated AS (
    SELECT update_dt::DATE AS date_load, 'driver' AS source FROM drivers
    UNION ALL SELECT update_dt::DATE, 'car' FROM car_pool
    UNION ALL SELECT dt::DATE, 'order' FROM rides
    UNION ALL SELECT modified_at::DATE, 'waybill' FROM waybill_files
    UNION ALL SELECT modified_at::DATE, 'payment' FROM payment_files
)
SELECT date_load,
       if(date_load < (SELECT max(date_load) FROM work_load_check), 'gap', 'new') AS kind,
       count(*) FILTER (source = 'driver') AS driver_cnt,
       count(*) FILTER (source = 'car') AS car_cnt,
       count(*) FILTER (source = 'order') AS order_cnt,
       count(*) FILTER (source = 'waybill') AS waybill_file_cnt,
       count(*) FILTER (source = 'payment') AS payment_file_cnt
FROM dated ANTI JOIN work_load_check USING (date_load)
WHERE date_load IS NOT NULL
GROUP BY date_load
