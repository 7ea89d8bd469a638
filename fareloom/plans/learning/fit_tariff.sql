-- The least-squares line through each hour's distances and prices.
SELECT hour(dt) AS order_hour, count(*) AS order_cnt, regr_intercept(price, distance) AS base_fare,
       regr_slope(price, distance) AS per_km,
       if(count(DISTINCT price) > 1, regr_r2(price, distance), NULL) AS r2
FROM rides
WHERE dt IS NOT NULL AND distance > 0 AND price > 0
GROUP BY ALL
HAVING count(DISTINCT distance) > 1
