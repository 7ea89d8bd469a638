-- Revenue by day and model, with all subtotals.
WITH modelled AS (
    SELECT distance, price, ride_end_dt::DATE AS ride_date,
           coalesce((SELECT model FROM trimmed_car_edits c
                     WHERE c.plate_num = r.plate_num AND update_dt <= ride_end_dt
                     ORDER BY update_dt DESC, model DESC NULLS FIRST LIMIT 1), 'unknown') AS model
    FROM completed_rides r
)
SELECT ['day_model', 'day', 'model', 'total'][grouping(ride_date, model) + 1] AS level,
       ride_date, model, count(*) AS ride_cnt,
       coalesce(sum(distance), 0)::DECIMAL(18, 2) AS distance_km,
       coalesce(sum(price), 0)::DECIMAL(18, 2) AS fare_amt,
       round(coalesce(sum(price), 0) * 0.2, 2)::DECIMAL(18, 2) AS commission_amt
FROM modelled
GROUP BY CUBE (ride_date, model)
HAVING count(*) > 0
