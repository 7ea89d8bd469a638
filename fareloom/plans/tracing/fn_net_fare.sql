-- What each paid ride earns its driver.
SELECT driver_pers_num AS personnel_num, ride_end_dt::DATE + 1 AS report_dt, ride_id, price_amt,
       distance_val, (0.8 * price_amt - 8.3082 * distance_val)::DECIMAL(18, 6) AS net_fare
FROM fact_rides
WHERE driver_pers_num != 2147483647 AND load_date <= ride_end_dt::DATE
