-- Each licence's distinct forward shifts, marked where they open an island and labelled by it.
WITH shifts AS (
    SELECT DISTINCT driver_license_num, work_start_dt, work_end_dt
    FROM scan_waybill_xml
    WHERE driver_license_num IS NOT NULL AND work_end_dt > work_start_dt
), marked AS (
    SELECT *, max(work_end_dt) OVER (
               PARTITION BY driver_license_num ORDER BY work_start_dt, work_end_dt
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reached_dt,
           coalesce(work_start_dt >= reached_dt, true) AS opens_island
    FROM shifts
)
SELECT *, max(work_start_dt) FILTER (opens_island) OVER (
           PARTITION BY driver_license_num ORDER BY work_start_dt, work_end_dt
       ) AS island_start
FROM marked
