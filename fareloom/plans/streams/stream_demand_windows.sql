-- Orders per pickup address in one-hour windows that start every half hour.
SELECT point_from, window_start, count(*) AS order_cnt,
       coalesce(sum(price), 0)::DECIMAL(18, 2) AS fare_amt
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTES, dt) - to_minutes(unnest([0, 30])) AS window_start
    FROM trimmed_orders
    WHERE dt IS NOT NULL AND point_from != ''
)
GROUP BY ALL
HAVING order_cnt >= 2
