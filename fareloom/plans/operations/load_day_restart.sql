-- A stopped run shows nothing of the business date; a resumed or repeated one shows it once.
SELECT 'stopped' AS phase, table_name, rows_before AS row_cnt, 0::BIGINT AS ledger_rows
FROM load_day
UNION ALL
SELECT unnest(['resumed', 'repeated']), table_name, rows_after, 1 FROM load_day
