-- Rides, fares and busy time per shift.
WITH shifts AS (
    SELECT car_plate_num, work_start_dt, waybill_num, driver_pers_num,
           max(date_sub('second', work_start_dt, work_end_dt)) AS shift_s
    FROM fact_waybills
    GROUP BY ALL
), shift_rides AS (
    SELECT car_plate_num, work_start_dt, waybill_num, driver_pers_num, ride_id, price_amt,
           ride_start_dt AS began, min(ride_end_dt) AS ended
    FROM rides_on_shift
    GROUP BY ALL
), totals AS (
    SELECT s.*, count(ride_id) AS ride_cnt,
           coalesce(sum(price_amt) FILTER (ended > began), 0)::DECIMAL(18, 2) AS fare_amt,
           coalesce(sum(date_sub('second', began, ended)) FILTER (ended > began), 0)::BIGINT
               AS busy_s
    FROM shifts s
    LEFT JOIN shift_rides USING (car_plate_num, work_start_dt, waybill_num, driver_pers_num)
    GROUP BY ALL
)
SELECT *, if(shift_s > 0, busy_s / shift_s, NULL) AS utilisation FROM totals
