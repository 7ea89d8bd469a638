-- Back pay for recovered rides.
WITH owed AS (
    SELECT driver_pers_num AS personnel_num, ride_end_dt::DATE + 1 AS report_dt,
           count(*) AS ride_cnt,
           round(coalesce(sum(0.8 * price_amt - 8.3082 * distance_val), 0), 2) AS extra
    FROM recover_rejected_rides
    WHERE driver_pers_num != 2147483647
    GROUP BY ALL
)
SELECT personnel_num, report_dt, ride_cnt, coalesce(amount, 0)::DECIMAL(18, 2) AS paid_amt,
       extra::DECIMAL(18, 2) AS extra_amt, (paid_amt + extra)::DECIMAL(18, 2) AS corrected_amt
FROM owed LEFT JOIN rep_drivers_payments USING (personnel_num, report_dt)
