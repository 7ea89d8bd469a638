-- The rows added by each day after the ledger's newest, through 2024-01-16.
WITH missed AS (
    SELECT unnest(generate_series(
        coalesce(max(date_load), DATE '2024-01-14') + 1, DATE '2024-01-16', INTERVAL 1 DAY
    ))::DATE AS date_load
    FROM work_load_check
)
SELECT date_load,
       count(*) FILTER (table_name = 'dim_drivers') AS dim_drivers,
       count(*) FILTER (table_name = 'dim_cars') AS dim_cars,
       count(*) FILTER (table_name = 'dim_clients') AS dim_clients,
       count(*) FILTER (table_name = 'fact_waybills') AS fact_waybills,
       count(*) FILTER (table_name = 'fact_payments') AS fact_payments,
       count(*) FILTER (table_name = 'fact_rides') AS fact_rides,
       count(*) FILTER (table_name = 'rep_drivers_payments') AS rep_drivers_payments
FROM missed LEFT JOIN rows_by_load_day ON added_on = date_load
GROUP BY ALL
