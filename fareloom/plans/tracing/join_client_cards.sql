-- Every card that each phone has had.
SELECT DISTINCT phone_num, replace(card_num, ' ', '') AS card_num
FROM dim_clients
WHERE card_num IS NOT NULL
