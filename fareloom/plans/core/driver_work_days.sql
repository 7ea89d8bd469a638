-- Each known driver's first start and seconds of work per day.
SELECT driver_pers_num AS personnel_num, min(work_start_dt) AS start_waybill,
       sum(date_sub('second', work_start_dt, work_end_dt))::BIGINT AS sum_work_time
FROM (SELECT DISTINCT driver_pers_num, work_start_dt, work_end_dt FROM fact_waybills)
WHERE driver_pers_num != 2147483647
GROUP BY driver_pers_num, work_start_dt::DATE
