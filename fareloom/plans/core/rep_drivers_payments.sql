-- Daily payouts: fares less 20% commission and 8.3082 per km for fuel and wear.
SELECT d.personnel_num, d.last_name, d.first_name, d.middle_name, d.card_num,
       round(sum(0.8 * price_amt - 8.3082 * distance_val), 2)::DECIMAL(18, 2) AS amount,
       ride_end_dt::DATE + 1 AS report_dt
FROM fact_rides r
JOIN dim_drivers d ON d.personnel_num = r.driver_pers_num
WHERE r.load_date <= ride_end_dt::DATE
GROUP BY ALL
