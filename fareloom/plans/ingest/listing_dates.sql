-- Each file's date by its directory listing, as read on 2024-01-19.
WITH spelled AS (
    SELECT *, regexp_extract_all(listing, '[^\s\pZ\v\x85]+') AS fields,
           regexp_extract(fields[-4] || ' ' || fields[-3], '^[A-Za-z]{3} \d\d?$') AS month_day,
           try_strptime('2024 ' || month_day, '%Y %b %d')::DATE AS this_year,
           try_strptime('2023 ' || month_day, '%Y %b %d')::DATE AS last_year
    FROM dropped_files
)
SELECT folder, file_name, if(this_year <= DATE '2024-01-19', this_year, last_year) AS listed_date,
       coalesce(listed_date = modified_at::DATE, false) AS agrees
FROM spelled
