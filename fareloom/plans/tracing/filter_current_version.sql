-- The open car versions.
SELECT * FROM dim_cars WHERE end_dt IS NULL
