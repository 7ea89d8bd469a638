-- Driver versions: one for a licence's first edit and for each change of card.
WITH openings AS (
    SELECT *, row_number() OVER edits AS edit_num
    FROM trimmed_driver_edits
    WHERE update_dt IS NOT NULL
    WINDOW edits AS (
        PARTITION BY driver_license_num
        ORDER BY update_dt, card_num, last_name, first_name, middle_name, birth_dt, driver_valid_to
    )
    QUALIFY edit_num = 1 OR card_num IS DISTINCT FROM lag(card_num) OVER edits
)
SELECT row_number() OVER (ORDER BY update_dt, driver_license_num, edit_num) AS personnel_num,
       update_dt AS start_dt, last_name, first_name, middle_name, birth_dt, card_num,
       driver_license_num, driver_valid_to AS driver_license_dt,
       lead(update_dt) OVER (PARTITION BY driver_license_num ORDER BY edit_num)
           - INTERVAL 1 SECOND AS end_dt
FROM openings
