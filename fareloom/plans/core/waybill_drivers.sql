-- Each valid waybill with the lowest and the highest personnel number that it can resolve to.
SELECT w.*, coalesce(min(d.personnel_num), 2147483647) AS first_pers_num,
       coalesce(max(d.personnel_num), 2147483647) AS valid_pers_num
FROM scan_waybill_xml w
LEFT JOIN dim_drivers d
    ON d.driver_license_num = w.driver_license_num
   AND d.start_dt <= w.work_start_dt AND d.start_dt::DATE <= w.load_date
GROUP BY ALL
