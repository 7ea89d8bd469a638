-- A receipt for each file that landed on the business date.
WITH parsed AS (
    SELECT 'waybills' AS folder, file_name, reason IS NULL AS is_valid FROM waybill_sheets
    UNION ALL
    SELECT 'payments', file_name, reason IS NULL FROM payment_lines
)
SELECT folder, file_name, date_trunc('second', modified_at) AS modified_at,
       strlen(body) AS byte_cnt, count(*) FILTER (is_valid) AS valid_cnt,
       count(*) FILTER (NOT is_valid) AS rejected_cnt
FROM dropped_files LEFT JOIN parsed USING (folder, file_name)
WHERE dropped_files.modified_at::DATE = DATE '2024-01-15'
GROUP BY ALL
