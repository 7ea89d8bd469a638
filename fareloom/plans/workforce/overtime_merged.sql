-- Driver days of more than seven hours, with overlapping shifts merged.
WITH shifts AS (
    SELECT DISTINCT driver_pers_num AS personnel_num, work_start_dt, work_end_dt
    FROM fact_waybills
    WHERE driver_pers_num != 2147483647 AND work_end_dt > work_start_dt
), openings AS (
    SELECT DISTINCT personnel_num, work_start_dt AS opened
    FROM shifts s
    WHERE NOT EXISTS (
        SELECT 1 FROM shifts o
        WHERE o.personnel_num = s.personnel_num
          AND o.work_start_dt < s.work_start_dt AND s.work_start_dt < o.work_end_dt
    )
), stretches AS (
    SELECT s.personnel_num, opened, max(work_end_dt) AS closed
    FROM shifts s
    ASOF JOIN openings o ON o.personnel_num = s.personnel_num AND work_start_dt >= opened
    GROUP BY ALL
)
SELECT personnel_num, min(opened) AS start_waybill,
       sum(date_sub('second', opened, closed))::BIGINT AS sum_work_time
FROM stretches
GROUP BY personnel_num, opened::DATE
HAVING sum_work_time > 7 * 3600
