-- Orders whose card differs from that of the phone's previous order.
SELECT client_phone AS phone_num, ride_id, dt AS start_dt, lag(card_num) OVER uses AS old_card,
       card_num
FROM trimmed_orders
WHERE dt IS NOT NULL AND client_phone IS NOT NULL
WINDOW uses AS (PARTITION BY client_phone ORDER BY dt, ride_id)
QUALIFY row_number() OVER uses > 1 AND card_num IS DISTINCT FROM old_card
