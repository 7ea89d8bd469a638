-- Broken files and invalid waybills.
SELECT file_name, position, reason, load_date FROM waybill_sheets WHERE reason IS NOT NULL
