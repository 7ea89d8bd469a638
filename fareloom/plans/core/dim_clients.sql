-- Client versions: one for a phone's first order and for each change of card.
WITH openings AS (
    SELECT *
    FROM trimmed_orders
    WHERE dt IS NOT NULL AND client_phone IS NOT NULL
    WINDOW uses AS (PARTITION BY client_phone ORDER BY dt, ride_id)
    QUALIFY row_number() OVER uses = 1 OR card_num IS DISTINCT FROM lag(card_num) OVER uses
)
SELECT client_phone AS phone_num, dt AS start_dt, card_num, '0' AS deleted_flag,
       lead(dt) OVER (PARTITION BY client_phone ORDER BY dt, ride_id) - INTERVAL 1 SECOND AS end_dt
FROM openings
