-- More than seven hours of work within 24 hours of an island's start.
SELECT w.driver_license_num, w.island_start AS window_start,
       sum(date_sub('second', i.island_start,
                    least(i.island_end, w.island_start + INTERVAL 24 HOURS)))::BIGINT AS work_s,
       count(*) AS island_cnt
FROM shift_islands w
JOIN shift_islands i
    ON i.driver_license_num = w.driver_license_num
   AND i.island_start >= w.island_start AND i.island_start < w.island_start + INTERVAL 24 HOURS
GROUP BY ALL
HAVING work_s > 7 * 3600
