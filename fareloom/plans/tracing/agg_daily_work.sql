-- Working time per driver and day.
SELECT * FROM driver_work_days
