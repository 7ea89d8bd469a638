-- Drivers' edits by load day.
SELECT driver_license_num, first_name, last_name, middle_name, driver_valid_to, card_num, update_dt,
       birth_dt, update_dt::DATE AS load_date
FROM trimmed_driver_edits
WHERE update_dt IS NOT NULL
