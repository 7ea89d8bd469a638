-- The earliest time of each of a ride's events.
SELECT ride AS ride_id,
       min(dt) FILTER (event = 'READY') AS ready_dt, min(dt) FILTER (event = 'BEGIN') AS begin_dt,
       min(dt) FILTER (event = 'END') AS end_dt, min(dt) FILTER (event = 'CANCEL') AS cancel_dt
FROM trimmed_events
WHERE dt IS NOT NULL AND event IN ('READY', 'BEGIN', 'END', 'CANCEL')
GROUP BY ALL
