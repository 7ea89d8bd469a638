-- Cars in service and retired, by model, at the end of each day.
WITH calendar AS (
    SELECT unnest(generate_series(DATE '2023-11-01', DATE '2024-01-15', INTERVAL 1 DAY))::DATE
        AS snapshot_date
), states AS (
    SELECT *
    FROM calendar JOIN dim_cars ON start_dt::DATE <= snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, plate_num
        ORDER BY start_dt DESC, model_name DESC NULLS FIRST, revision_dt DESC NULLS FIRST,
                 deleted_flag DESC NULLS FIRST
    ) = 1
)
SELECT snapshot_date, coalesce(model_name, 'unknown') AS model_name,
       count(*) FILTER (deleted_flag IS DISTINCT FROM 'Y') AS active_cnt,
       count(*) FILTER (deleted_flag = 'Y') AS retired_cnt
FROM states
GROUP BY ALL
