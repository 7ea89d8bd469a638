-- Cars' edits by load day.
SELECT plate_num, model, revision_dt, register_dt, finished_flag, update_dt,
       update_dt::DATE AS load_date
FROM trimmed_car_edits
WHERE update_dt IS NOT NULL
