-- Rides and distance since each car's last inspection.
SELECT c.*, count(ride_id) AS ride_cnt, coalesce(sum(distance), 0)::DECIMAL(18, 2) AS distance_km,
       max(ride_end_dt) AS last_ride_dt
FROM (SELECT plate_num, max(revision_dt) AS revision_dt FROM trimmed_car_edits GROUP BY ALL) c
LEFT JOIN completed_rides r
    ON r.plate_num = c.plate_num AND ride_end_dt >= coalesce(revision_dt, '-infinity')
GROUP BY ALL
