-- The three most ordered destinations from each address.
SELECT point_from,
       row_number() OVER (PARTITION BY point_from ORDER BY count(*) DESC, point_to) AS place,
       point_to, count(*) AS order_cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY point_from) AS share,
       median(price::DOUBLE) AS median_price
FROM trimmed_orders
WHERE point_from != '' AND point_to != ''
GROUP BY point_from, point_to
QUALIFY place <= 3
