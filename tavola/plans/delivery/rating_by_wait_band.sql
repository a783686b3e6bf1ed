-- Delivered orders with lines and an order time per pickup-wait band, rated ones and mean rating.
WITH o AS (SELECT order_id, min(order_time) AS order_time FROM pizza_lines GROUP BY order_id),
d AS (
  SELECT order_id, runner_id, try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup_time
  FROM pizza_deliveries
), r AS (
  SELECT DISTINCT order_id, runner_id, rating FROM runner_ratings WHERE rating BETWEEN 1 AND 5
), w AS (
  SELECT date_sub('minute', o.order_time, d.pickup_time) AS wait, r.rating
  FROM o JOIN d ON o.order_id = d.order_id
  LEFT JOIN r ON r.order_id = d.order_id AND r.runner_id = d.runner_id
  WHERE d.pickup_time IS NOT NULL AND o.order_time IS NOT NULL
), b AS (
  SELECT CASE WHEN wait < 15 THEN '0-15' WHEN wait < 30 THEN '15-30' WHEN wait < 60 THEN '30-60'
              ELSE '60+' END AS wait_band, rating
  FROM w
)
SELECT wait_band, CAST(count(*) AS BIGINT) AS orders, CAST(count(rating) AS BIGINT) AS rated_orders,
       CASE WHEN count(rating) > 0
            THEN CAST((200 * sum(rating) + count(rating)) // (2 * count(rating)) AS DOUBLE) / 100 END AS avg_rating
FROM b GROUP BY wait_band
