-- Runs of a plate's events without a gap of more than an hour.
WITH marked AS (
    SELECT *, coalesce(dt > lag(dt) OVER (PARTITION BY car_plate_num ORDER BY dt) + INTERVAL 1 HOUR,
                       true) AS opens
    FROM trimmed_events
    WHERE dt IS NOT NULL AND car_plate_num != ''
), labelled AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY car_plate_num ORDER BY dt) AS session_num
    FROM marked
)
SELECT car_plate_num, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS event_cnt,
       count(*) FILTER (event = 'END') AS end_cnt
FROM labelled
GROUP BY car_plate_num, session_num
