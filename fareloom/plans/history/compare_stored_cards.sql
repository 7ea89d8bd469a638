-- Each phone's latest inherited card beside its last used one.
WITH last_orders AS (
    SELECT *, client_phone AS phone_num
    FROM trimmed_orders
    WHERE client_phone IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_phone ORDER BY dt DESC, ride_id DESC) = 1
)
SELECT phone_num, s.card_num AS stored_card, s.start_dt AS stored_start_dt,
       o.card_num AS order_card, o.dt AS order_dt,
       CASE WHEN s.start_dt IS NULL THEN 'new'
            WHEN o.dt IS NULL THEN 'dormant'
            WHEN s.card_num IS NOT DISTINCT FROM o.card_num THEN 'same'
            ELSE 'changed'
       END AS status
FROM latest_inherited_clients s FULL JOIN last_orders o USING (phone_num)
