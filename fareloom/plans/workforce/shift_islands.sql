-- Unbroken stretches of work.
SELECT driver_license_num, island_start, max(work_end_dt) AS island_end, count(*) AS shift_cnt,
       date_sub('second', max(reached_dt) FILTER (opens_island), island_start) AS rest_before_s
FROM marked_shifts
GROUP BY driver_license_num, island_start
