-- Driver days of more than seven hours.
SELECT * FROM driver_work_days WHERE sum_work_time > 7 * 3600
