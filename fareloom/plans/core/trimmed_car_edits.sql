-- The edits of cars' records, with their text trimmed.
SELECT regexp_replace(COLUMNS('plate|model|flag'), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'),
       revision_dt, register_dt, update_dt
FROM car_pool
