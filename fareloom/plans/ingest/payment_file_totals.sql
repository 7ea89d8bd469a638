-- Control totals for every payment file.
SELECT f.file_name, f.modified_at::DATE AS load_date,
       count(line_num) FILTER (reason IS NULL) AS valid_cnt,
       count(reason) AS rejected_cnt,
       count(*) FILTER (reason IS NULL AND transaction_dt::DATE < l.load_date) AS late_cnt,
       coalesce(sum(transaction_amt) FILTER (reason IS NULL), 0)::DECIMAL(18, 2) AS amount,
       min(transaction_dt) FILTER (reason IS NULL) AS first_dt,
       max(transaction_dt) FILTER (reason IS NULL) AS last_dt
FROM payment_files f
LEFT JOIN payment_lines l USING (file_name)
GROUP BY f.file_name, f.modified_at
