-- Every valid payment line, once.
SELECT * FROM stream_payment_files
