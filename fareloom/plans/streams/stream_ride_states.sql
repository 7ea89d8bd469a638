-- Each ride's state by its earliest closing event.
WITH closings AS (
    SELECT *
    FROM trimmed_events
    WHERE event IN ('END', 'CANCEL') AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride ORDER BY dt, event DESC, car_plate_num) = 1
)
SELECT ride_id AS ride,
       CASE WHEN event = 'END' THEN 'completed'
            WHEN event = 'CANCEL' THEN 'cancelled'
            WHEN begin_dt IS NOT NULL THEN 'under_way'
            ELSE 'waiting'
       END AS state,
       ready_dt, begin_dt, dt AS closed_dt, car_plate_num
FROM ride_event_times LEFT JOIN closings c ON c.ride = ride_id
