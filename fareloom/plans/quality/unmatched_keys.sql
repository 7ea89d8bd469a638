-- Keys without a counterpart.
SELECT problem, key_value, count(*) AS row_cnt
FROM (
    SELECT 'event_without_order' AS problem, ride::VARCHAR AS key_value
    FROM movement ANTI JOIN rides ON ride = ride_id
    UNION ALL
    SELECT 'order_without_event', ride_id::VARCHAR FROM rides ANTI JOIN movement ON ride = ride_id
    UNION ALL
    SELECT 'event_plate_unknown', car_plate_num
    FROM trimmed_events ANTI JOIN trimmed_car_edits ON car_plate_num = plate_num
    UNION ALL
    SELECT 'waybill_plate_unknown', car_plate_num
    FROM scan_waybill_xml ANTI JOIN trimmed_car_edits ON car_plate_num = plate_num
    UNION ALL
    SELECT 'waybill_licence_unknown', driver_license_num
    FROM scan_waybill_xml ANTI JOIN trimmed_driver_edits USING (driver_license_num)
    UNION ALL
    SELECT 'payment_card_unknown', p.card_num
    FROM fact_payments p ANTI JOIN trimmed_orders o ON p.card_num = replace(o.card_num, ' ', '')
)
WHERE key_value IS NOT NULL
GROUP BY ALL
