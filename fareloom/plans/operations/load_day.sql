-- Each published table's size before and after the business date is loaded.
WITH speeding AS (
    SELECT DISTINCT driver_pers_num, ride_id, load_date
    FROM fact_rides
    JOIN rep_drivers_violations ON personnel_num = driver_pers_num AND ride = ride_id
), shifts AS (
    SELECT DISTINCT through, driver_pers_num, work_start_dt, work_end_dt
    FROM fact_waybills JOIN load_cutoffs ON load_date <= through
    WHERE driver_pers_num != 2147483647
), visible AS (
    SELECT table_name, through, amount
    FROM rows_by_load_day JOIN load_cutoffs ON added_on <= through
    UNION ALL
    SELECT 'rep_drivers_violations', through, NULL
    FROM speeding JOIN load_cutoffs ON load_date <= through
    UNION ALL
    SELECT 'rep_drivers_overtime', through, NULL
    FROM shifts
    GROUP BY through, driver_pers_num, work_start_dt::DATE
    HAVING sum(date_sub('second', work_start_dt, work_end_dt)) > 7 * 3600
    UNION ALL
    SELECT 'rep_clients_hist', through, debt_amt FROM client_report_by_cutoff
), published AS (
    SELECT unnest([
        'dim_drivers', 'dim_cars', 'dim_clients', 'fact_waybills', 'fact_payments', 'fact_rides',
        'rep_drivers_payments', 'rep_drivers_violations', 'rep_drivers_overtime', 'rep_clients_hist'
    ]) AS table_name
)
SELECT table_name, count(*) FILTER (through = DATE '2024-01-14') AS rows_before,
       count(*) FILTER (through = DATE '2024-01-15') AS rows_after,
       (sum(amount) FILTER (through = DATE '2024-01-15'))::DECIMAL(18, 2) AS amount_after
FROM published LEFT JOIN visible USING (table_name)
GROUP BY ALL
