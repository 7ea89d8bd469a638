-- Every row of the tables that grow daily, with the day that adds it and its amount of money.
SELECT 'dim_drivers' AS table_name, start_dt::DATE AS added_on, NULL::DECIMAL(18, 2) AS amount
FROM dim_drivers
UNION ALL SELECT 'dim_cars', start_dt::DATE, NULL FROM dim_cars
UNION ALL SELECT 'dim_clients', start_dt::DATE, NULL FROM dim_clients
UNION ALL SELECT 'fact_waybills', load_date, NULL FROM fact_waybills
UNION ALL SELECT 'fact_payments', load_date, transaction_amt FROM fact_payments
UNION ALL SELECT 'fact_rides', load_date, price_amt FROM fact_rides
UNION ALL SELECT 'rep_drivers_payments', report_dt - 1, amount FROM rep_drivers_payments
