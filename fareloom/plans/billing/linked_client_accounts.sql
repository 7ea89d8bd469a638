-- Phones grouped by the cards that they share.
WITH RECURSIVE uses AS (
    SELECT client_phone AS phone_num, nullif(replace(card_num, ' ', ''), '') AS card,
           count(*) AS order_cnt
    FROM trimmed_orders
    WHERE client_phone IS NOT NULL
    GROUP BY ALL
), reachable AS (
    SELECT phone_num, phone_num AS other FROM uses
    UNION
    SELECT r.phone_num, b.phone_num
    FROM reachable r JOIN uses a ON a.phone_num = r.other JOIN uses b ON b.card = a.card
), members AS (
    SELECT phone_num, min(other) AS account_phone FROM reachable GROUP BY ALL
), accounts AS (
    SELECT account_phone, count(DISTINCT phone_num) AS phone_cnt, count(DISTINCT card) AS card_cnt,
           sum(order_cnt)::BIGINT AS order_cnt
    FROM members JOIN uses USING (phone_num)
    GROUP BY ALL
)
SELECT * FROM members JOIN accounts USING (account_phone)
