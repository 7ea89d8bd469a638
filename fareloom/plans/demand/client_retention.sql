-- Returning clients by weekly cohort.
WITH dated AS (
    SELECT client_phone, date_trunc('week', dt)::DATE AS order_week,
           min(order_week) OVER (PARTITION BY client_phone) AS cohort_week
    FROM trimmed_orders
    WHERE client_phone IS NOT NULL AND dt IS NOT NULL
), weeks AS (
    SELECT cohort_week, (order_week - cohort_week) // 7 AS week_num,
           count(DISTINCT client_phone) AS client_cnt, count(*) AS order_cnt
    FROM dated
    GROUP BY ALL
)
SELECT *,
       client_cnt / first(client_cnt) OVER (PARTITION BY cohort_week ORDER BY week_num) AS retention
FROM weeks
