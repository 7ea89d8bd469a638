-- The inherited client dimension, continued with the orders newer than it.
WITH openings AS (
    SELECT o.*
    FROM trimmed_orders o
    LEFT JOIN latest_inherited_clients s ON s.phone_num = o.client_phone
    WHERE o.client_phone IS NOT NULL AND o.dt IS NOT NULL
      AND (s.start_dt IS NULL OR o.dt > s.start_dt)
    WINDOW uses AS (PARTITION BY o.client_phone ORDER BY o.dt, o.ride_id)
    QUALIFY if(row_number() OVER uses = 1,
               s.phone_num IS NULL OR o.card_num IS DISTINCT FROM s.card_num,
               o.card_num IS DISTINCT FROM lag(o.card_num) OVER uses)
)
SELECT phone_num, start_dt, card_num, deleted_flag,
       coalesce(end_dt, (SELECT min(dt) - INTERVAL 1 SECOND FROM openings
                         WHERE client_phone = phone_num)) AS end_dt
FROM trimmed_inherited_clients
UNION ALL
SELECT client_phone, dt, card_num, '0',
       lead(dt) OVER (PARTITION BY client_phone ORDER BY dt, ride_id) - INTERVAL 1 SECOND
FROM openings
