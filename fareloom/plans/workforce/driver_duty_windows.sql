-- Successive duty days of 24 hours.
WITH RECURSIVE duty AS (
    SELECT driver_license_num, 1::BIGINT AS window_num, min(island_start) AS window_start
    FROM shift_islands
    GROUP BY driver_license_num
    UNION ALL
    SELECT driver_license_num, window_num + 1,
           min(greatest(island_start, window_start + INTERVAL 24 HOURS))
    FROM duty JOIN shift_islands USING (driver_license_num)
    WHERE island_end > window_start + INTERVAL 24 HOURS
    GROUP BY driver_license_num, window_num
)
SELECT driver_license_num, window_num, window_start,
       sum(date_sub('second', greatest(island_start, window_start),
                    least(island_end, window_start + INTERVAL 24 HOURS)))::BIGINT AS work_s,
       work_s > 7 * 3600 AS overtime
FROM duty JOIN shift_islands USING (driver_license_num)
WHERE island_end > window_start AND island_start < window_start + INTERVAL 24 HOURS
GROUP BY driver_license_num, window_num, window_start
