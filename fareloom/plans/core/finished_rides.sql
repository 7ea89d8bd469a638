-- Every closing event of an order; closing_id tells repeated ones apart.
SELECT row_number() OVER () AS closing_id, o.ride_id, o.point_from AS point_from_txt,
       o.point_to AS point_to_txt, o.distance AS distance_val, o.price AS price_amt,
       o.client_phone AS client_phone_num, e.event, e.car_plate_num, t.ready_dt AS ride_arrival_dt,
       t.begin_dt AS ride_start_dt, e.dt AS ride_end_dt, o.dt AS order_dt, o.dt::DATE AS load_date
FROM trimmed_orders o
JOIN trimmed_events e ON e.ride = o.ride_id
JOIN ride_event_times t ON t.ride_id = o.ride_id
WHERE e.event IN ('END', 'CANCEL') AND e.dt IS NOT NULL AND o.dt IS NOT NULL
