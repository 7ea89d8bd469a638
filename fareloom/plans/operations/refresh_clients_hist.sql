-- The client report's rows that 2024-01-15 adds or changes.
WITH earlier AS (
    SELECT * EXCLUDE (through) FROM client_report_by_cutoff WHERE through = DATE '2024-01-14'
), changed AS (
    SELECT * EXCLUDE (through) FROM client_report_by_cutoff WHERE through = DATE '2024-01-15'
    EXCEPT
    SELECT * FROM earlier
)
SELECT c.phone_num, if(e.phone_num IS NULL, 'insert', 'update') AS change, c.* EXCLUDE (phone_num),
       e.debt_amt AS debt_before
FROM changed c LEFT JOIN earlier e ON e.phone_num = c.phone_num
