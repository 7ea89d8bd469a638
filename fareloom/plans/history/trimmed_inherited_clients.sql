-- The inherited client dimension, with its text trimmed.
SELECT regexp_replace(COLUMNS('_num$|flag'), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'),
       start_dt, end_dt
FROM stored_clients
