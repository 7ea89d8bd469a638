-- Completed orders with a positive price and a card.
SELECT ride_id, replace(card_num, ' ', '') AS card_num, price, end_dt AS ride_end_dt
FROM trimmed_orders JOIN ride_event_times USING (ride_id)
WHERE price > 0 AND card_num != '' AND end_dt IS NOT NULL
