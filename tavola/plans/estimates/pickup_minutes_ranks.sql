-- Every delivered order's wait per courier with its rank among the courier's sorted waits.
WITH d AS (
  SELECT order_id, runner_id, try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup_time
  FROM pizza_deliveries
), o AS (SELECT order_id, min(order_time) AS order_time FROM pizza_lines GROUP BY order_id),
w AS (
  SELECT d.runner_id, date_sub('minute', o.order_time, d.pickup_time) AS wait
  FROM o JOIN d ON o.order_id = d.order_id
  WHERE d.pickup_time IS NOT NULL AND o.order_time IS NOT NULL AND d.runner_id IS NOT NULL
)
SELECT runner_id, wait, row_number() OVER (PARTITION BY runner_id ORDER BY wait) AS rank,
       count(*) OVER (PARTITION BY runner_id) AS n
FROM w
