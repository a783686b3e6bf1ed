-- Per day of the order's earliest time: orders, lines, outcomes and delivered base revenue.
WITH o AS (
  SELECT order_id, count(*) AS items, min(order_time) AS order_time,
         sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS revenue
  FROM pizza_lines GROUP BY order_id
), d AS (
  SELECT order_id, try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL AS delivered
  FROM pizza_deliveries
)
SELECT CAST(o.order_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(o.items) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE d.delivered) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE d.order_id IS NOT NULL AND NOT d.delivered) AS BIGINT) AS cancelled_orders,
       CAST(coalesce(sum(o.revenue) FILTER (WHERE d.delivered), 0) AS BIGINT) AS revenue
FROM o LEFT JOIN d ON o.order_id = d.order_id
WHERE o.order_time IS NOT NULL
GROUP BY 1
