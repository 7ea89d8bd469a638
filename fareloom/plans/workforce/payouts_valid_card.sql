-- Daily payouts with each shift booked to the driver version valid at its start.
WITH booked AS (
    SELECT r.*, w.valid_pers_num AS personnel_num
    FROM finished_rides r
    JOIN waybill_drivers w
        ON w.car_plate_num = r.car_plate_num AND w.load_date <= r.load_date
       AND r.ride_arrival_dt BETWEEN w.work_start_dt AND w.work_end_dt
    QUALIFY row_number() OVER (
        PARTITION BY closing_id ORDER BY w.work_start_dt, w.waybill_num, w.valid_pers_num
    ) = 1
)
SELECT personnel_num, last_name, first_name, middle_name, card_num,
       round(sum(0.8 * price_amt - 8.3082 * distance_val), 2)::DECIMAL(18, 2) AS amount,
       ride_end_dt::DATE + 1 AS report_dt
FROM booked JOIN dim_drivers USING (personnel_num)
WHERE load_date <= ride_end_dt::DATE
GROUP BY ALL
