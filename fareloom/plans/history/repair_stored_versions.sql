-- The inherited client dimension as a clean history.
WITH kept AS (
    SELECT *
    FROM trimmed_inherited_clients
    QUALIFY row_number() OVER (
        PARTITION BY phone_num, start_dt
        ORDER BY end_dt DESC NULLS FIRST, card_num DESC NULLS LAST, deleted_flag DESC
    ) = 1
), openings AS (
    SELECT *
    FROM kept
    WINDOW history AS (PARTITION BY phone_num ORDER BY start_dt)
    QUALIFY row_number() OVER history = 1 OR card_num IS DISTINCT FROM lag(card_num) OVER history
)
SELECT phone_num, start_dt, card_num, deleted_flag,
       lead(start_dt) OVER (PARTITION BY phone_num ORDER BY start_dt) - INTERVAL 1 SECOND AS end_dt
FROM openings
