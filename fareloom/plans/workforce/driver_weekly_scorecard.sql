-- The three driver reports per week, ranked by payout.
WITH entries AS (
    SELECT personnel_num, report_dt - 1 AS dated, amount FROM rep_drivers_payments
    UNION ALL BY NAME
    SELECT personnel_num, start_waybill::DATE AS dated, sum_work_time FROM rep_drivers_overtime
    UNION ALL BY NAME
    SELECT personnel_num, min(ride_end_dt)::DATE AS dated, ride
    FROM rep_drivers_violations
    JOIN fact_rides ON driver_pers_num = personnel_num AND ride_id = ride
    GROUP BY ALL
), weeks AS (
    SELECT personnel_num, date_trunc('week', dated)::DATE AS week_start,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS payout_amt, count(ride) AS violation_cnt,
           count(sum_work_time) AS overtime_days,
           coalesce(sum(sum_work_time - 7 * 3600), 0)::BIGINT AS excess_s
    FROM entries
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY week_start ORDER BY payout_amt DESC) AS payout_rank FROM weeks
