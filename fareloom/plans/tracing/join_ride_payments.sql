-- Each phone's fares with the payment that settles them.
SELECT phone_num, price_amt, count(*) AS rides_cnt,
       count(*) - count(ride_start_dt) AS cancelled_cnt, paid AS transaction_amt
FROM ride_settlements
GROUP BY ALL
