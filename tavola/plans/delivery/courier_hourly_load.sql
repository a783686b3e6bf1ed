-- Dispatches and deliveries per courier, day and hour of the order's earliest order time.
WITH o AS (
  SELECT order_id, min(order_time) AS order_time FROM pizza_lines GROUP BY order_id
)
SELECT d.runner_id, CAST(o.order_time AS DATE) AS day, CAST(hour(o.order_time) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS dispatches,
       CAST(count(*) FILTER (WHERE try_strptime(trim(d.pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS BIGINT) AS delivered
FROM pizza_deliveries d JOIN o ON d.order_id = o.order_id
WHERE d.runner_id IS NOT NULL AND o.order_time IS NOT NULL
GROUP BY 1, 2, 3
