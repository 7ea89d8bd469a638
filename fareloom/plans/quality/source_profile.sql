-- Nulls, distinct values, padding and length of every column.
WITH records AS (
    SELECT 'drivers' AS table_name, to_json(t) AS record FROM drivers t
    UNION ALL SELECT 'car_pool', to_json(t) FROM car_pool t
    UNION ALL SELECT 'rides', to_json(t) FROM rides t
    UNION ALL SELECT 'movement', to_json(t) FROM movement t
), fields AS (
    SELECT 'drivers' AS table_name, * FROM (DESCRIBE drivers)
    UNION ALL SELECT 'car_pool', * FROM (DESCRIBE car_pool)
    UNION ALL SELECT 'rides', * FROM (DESCRIBE rides)
    UNION ALL SELECT 'movement', * FROM (DESCRIBE movement)
), cells AS (
    SELECT table_name, column_name, record, record ->> column_name AS value,
           regexp_replace(value, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS core,
           column_type = 'VARCHAR' AS is_text
    FROM fields LEFT JOIN records USING (table_name)
)
SELECT table_name, column_name, count(record) AS row_cnt, count(record) - count(value) AS null_cnt,
       count(DISTINCT value) AS distinct_cnt,
       if(is_text, count(*) FILTER (core != value), NULL) AS padded_cnt,
       if(is_text, count(*) FILTER (core = ''), NULL) AS blank_cnt,
       if(is_text, max(length(value)), NULL) AS max_length
FROM cells
GROUP BY table_name, column_name, is_text
