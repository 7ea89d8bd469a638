-- The orders, with their text trimmed.
SELECT ride_id, dt,
       regexp_replace(COLUMNS('phone|card|point'), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'),
       distance, price
FROM rides
