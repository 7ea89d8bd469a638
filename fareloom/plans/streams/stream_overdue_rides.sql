-- Orders not closed within three hours.
SELECT ride_id, dt + INTERVAL 3 HOURS AS deadline_dt,
       CASE WHEN begin_dt <= deadline_dt THEN 'under_way'
            WHEN ready_dt <= deadline_dt THEN 'waiting'
            ELSE 'no_car'
       END AS stage
FROM rides LEFT JOIN ride_event_times USING (ride_id)
WHERE dt IS NOT NULL AND NOT coalesce(end_dt <= deadline_dt OR cancel_dt <= deadline_dt, false)
