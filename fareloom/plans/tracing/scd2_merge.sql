-- The driver versions that the edits from 2024-01-15 on close and add.
WITH touched AS (
    SELECT *
    FROM dim_drivers
    WHERE greatest(start_dt, end_dt + INTERVAL 1 SECOND) >= TIMESTAMP '2024-01-15'
)
SELECT 'added' AS change, * FROM touched
UNION ALL
SELECT 'removed', * REPLACE (NULL AS end_dt) FROM touched WHERE start_dt < TIMESTAMP '2024-01-15'
