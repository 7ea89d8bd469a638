-- Files, bytes, empty files and files sent again, per drop and day.
SELECT folder, modified_at::DATE AS load_date, count(*) AS file_cnt,
       sum(strlen(body))::BIGINT AS byte_cnt,
       count(*) FILTER (body = '') AS empty_cnt,
       count(*) FILTER (body != '' AND delivery > 1) AS resent_cnt
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY folder, body ORDER BY modified_at, file_name) AS delivery
    FROM dropped_files
)
GROUP BY ALL
