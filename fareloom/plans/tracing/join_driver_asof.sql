-- Waybills with their first and their valid driver version.
SELECT * FROM waybill_drivers
