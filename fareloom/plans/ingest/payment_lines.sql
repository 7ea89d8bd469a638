-- Every payment line that isn't blank, with its first fault.
WITH lines AS (
    SELECT file_name, modified_at::DATE AS load_date,
           unnest(string_split(body, chr(10))) AS line,
           generate_subscripts(string_split(body, chr(10)), 1) AS line_num
    FROM payment_files
), split AS (
    SELECT *, list_transform(
        string_split(line, chr(9)),
        lambda field: regexp_replace(field, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS fields
    FROM lines
)
SELECT file_name, line_num, load_date, regexp_replace(line, '\r$', '') AS raw_line,
       try_strptime(regexp_extract(fields[1], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                    '%Y-%m-%d %H:%M:%S') AS transaction_dt,
       fields[2] AS card_num,
       TRY_CAST(regexp_extract(fields[3], '^-?\d{1,10}(\.\d\d?)?$') AS DECIMAL(12, 2))
           AS transaction_amt,
       CASE WHEN len(fields) != 3 THEN 'field_count'
            WHEN transaction_dt IS NULL THEN 'bad_time'
            WHEN card_num = '' THEN 'no_card'
            WHEN transaction_amt IS NULL THEN 'bad_amount'
       END AS reason
FROM split
WHERE array_to_string(fields, '') != ''
