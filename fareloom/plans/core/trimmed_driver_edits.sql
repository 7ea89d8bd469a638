-- The edits of drivers' records, with their text trimmed.
SELECT regexp_replace(COLUMNS('_num$|_name$'), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'),
       driver_valid_to, update_dt, birth_dt
FROM drivers
