-- Rides with an irregular path or not exactly one car.
SELECT ride,
       string_agg(event, '>' ORDER BY dt, list_position(['READY', 'BEGIN', 'END', 'CANCEL'], event),
                  event) AS path,
       count(*) AS event_cnt, count(DISTINCT car_plate_num) AS car_cnt,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM (SELECT DISTINCT * FROM trimmed_events WHERE event IS NOT NULL AND dt IS NOT NULL)
GROUP BY ride
HAVING NOT (car_cnt = 1 AND path IN ('READY>BEGIN>END', 'READY>CANCEL', 'CANCEL'))
