-- The payout report, with the number of ride facts behind each amount.
SELECT personnel_num, report_dt, count(*) AS ride_cnt, amount
FROM rep_drivers_payments
JOIN fact_rides ON driver_pers_num = personnel_num AND ride_end_dt::DATE + 1 = report_dt
WHERE load_date < report_dt
GROUP BY ALL
