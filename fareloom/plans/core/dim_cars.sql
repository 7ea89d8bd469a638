-- Car versions: one for every edit.
SELECT plate_num, update_dt AS start_dt, model AS model_name, revision_dt,
       finished_flag AS deleted_flag,
       lead(update_dt) OVER (
           PARTITION BY plate_num ORDER BY update_dt, model, revision_dt, finished_flag
       ) - INTERVAL 1 SECOND AS end_dt
FROM trimmed_car_edits
WHERE update_dt IS NOT NULL
