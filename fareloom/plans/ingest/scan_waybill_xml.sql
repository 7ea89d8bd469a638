-- The valid waybills.
SELECT * EXCLUDE (modified_at, reason) FROM waybill_sheets WHERE reason IS NULL
