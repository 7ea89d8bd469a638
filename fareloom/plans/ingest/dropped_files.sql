-- The files of both drops.
SELECT 'waybills' AS folder, * FROM waybill_files
UNION ALL BY NAME
SELECT 'payments' AS folder, * FROM payment_files
