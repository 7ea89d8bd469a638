-- The ride events, with their text trimmed.
SELECT ride,
       regexp_replace(COLUMNS('event|plate'), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'),
       dt
FROM movement
