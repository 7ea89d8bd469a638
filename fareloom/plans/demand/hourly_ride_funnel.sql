-- Each hour's orders by the stage that they reached.
SELECT date_trunc('hour', dt) AS hour_start, count(*) AS order_cnt, count(ready_dt) AS arrived_cnt,
       count(begin_dt) AS started_cnt, count(end_dt) AS completed_cnt,
       count(cancel_dt) FILTER (end_dt IS NULL) AS cancelled_cnt,
       order_cnt - completed_cnt - cancelled_cnt AS open_cnt,
       avg(date_sub('second', dt, ready_dt)) FILTER (date_sub('second', dt, ready_dt) >= 0)
           AS mean_wait_s
FROM rides LEFT JOIN ride_event_times USING (ride_id)
WHERE dt IS NOT NULL
GROUP BY hour_start
