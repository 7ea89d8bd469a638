-- Each phone's rides, cancellations, spend and debt.
SELECT phone_num, count(*) AS rides_cnt, count(*) FILTER (ride_start_dt IS NULL) AS cancelled_cnt,
       sum(coalesce(paid, 0))::DECIMAL(18, 2) AS spent_amt,
       sum(if(paid IS NULL, price_amt, 0))::DECIMAL(18, 2) AS debt_amt,
       (SELECT max(start_dt) FROM dim_clients c WHERE c.phone_num = s.phone_num) AS start_dt
FROM ride_settlements s
GROUP BY phone_num
