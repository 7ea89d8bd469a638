-- Rejected rows and their share, per source, day and reason.
SELECT source, load_date, reason, count(*) AS row_cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY source, load_date) AS share
FROM (
    SELECT 'waybills' AS source, load_date, reason FROM waybill_sheets
    UNION ALL SELECT 'payments', load_date, reason FROM payment_lines
    UNION ALL SELECT 'rides', load_date, reason FROM reject_rides
    UNION ALL SELECT 'rides', load_date, NULL FROM fact_rides
)
GROUP BY source, load_date, reason
QUALIFY reason IS NOT NULL
