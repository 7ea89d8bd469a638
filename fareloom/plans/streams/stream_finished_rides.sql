-- Distinct closing events within 72 hours of their order.
SELECT DISTINCT ride_id, event, e.dt AS ride_end_dt, o.dt AS order_dt, client_phone, distance, price
FROM trimmed_orders o JOIN trimmed_events e ON e.ride = o.ride_id
WHERE event IN ('END', 'CANCEL') AND e.dt BETWEEN o.dt AND o.dt + INTERVAL 72 HOURS
