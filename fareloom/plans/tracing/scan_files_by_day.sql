-- The dropped files of the business date.
SELECT folder, file_name, modified_at::DATE AS load_date, body
FROM dropped_files
WHERE load_date = DATE '2024-01-15'
