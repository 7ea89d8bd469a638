-- Totals of the inherited, the emptied and the rebuilt client dimension.
SELECT 'stored' AS stage, count(*) AS version_cnt, count(*) - count(end_dt) AS open_cnt,
       count(DISTINCT phone_num) AS phone_cnt, min(start_dt) AS first_start_dt
FROM trimmed_inherited_clients
UNION ALL
SELECT 'emptied', 0, 0, 0, NULL
UNION ALL
SELECT 'rebuilt', count(*), count(*) - count(end_dt), count(DISTINCT phone_num), min(start_dt)
FROM dim_clients
