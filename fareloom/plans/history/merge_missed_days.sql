-- The difference between the client versions of the ledger's days and those of all days.
WITH openings AS (
    SELECT *
    FROM trimmed_orders
    WHERE client_phone IS NOT NULL AND dt::DATE IN (SELECT date_load FROM work_load_check)
    WINDOW uses AS (PARTITION BY client_phone ORDER BY dt, ride_id)
    QUALIFY row_number() OVER uses = 1 OR card_num IS DISTINCT FROM lag(card_num) OVER uses
), earlier AS (
    SELECT client_phone AS phone_num, dt AS start_dt, card_num,
           lead(dt) OVER (PARTITION BY client_phone ORDER BY dt, ride_id)
               - INTERVAL 1 SECOND AS end_dt
    FROM openings
), later AS (
    SELECT * EXCLUDE (deleted_flag) FROM dim_clients
)
SELECT 'removed' AS change, * FROM (FROM earlier EXCEPT ALL FROM later)
UNION ALL
SELECT 'added', * FROM (FROM later EXCEPT ALL FROM earlier)
