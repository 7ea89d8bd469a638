-- Every changed field of every distinct edit.
WITH edits AS (
    SELECT driver_license_num, update_dt,
           [card_num, last_name, first_name, middle_name, birth_dt::VARCHAR,
            driver_valid_to::VARCHAR] AS fields,
           row_number() OVER (
               PARTITION BY driver_license_num
               ORDER BY update_dt, card_num, last_name, first_name, middle_name, birth_dt,
                        driver_valid_to
           ) AS edit_num
    FROM (SELECT DISTINCT * FROM trimmed_driver_edits WHERE update_dt IS NOT NULL)
), compared AS (
    SELECT b.driver_license_num, b.edit_num, b.update_dt,
           unnest(['card_num', 'last_name', 'first_name', 'middle_name', 'birth_dt',
                   'driver_valid_to']) AS field,
           unnest(a.fields) AS old_value, unnest(b.fields) AS new_value
    FROM edits a
    JOIN edits b ON b.driver_license_num = a.driver_license_num AND b.edit_num = a.edit_num + 1
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
