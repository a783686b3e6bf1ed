-- Orders per size, split by dispatch outcome.
WITH o AS (SELECT order_id, count(*) AS items FROM pizza_lines GROUP BY order_id),
d AS (SELECT order_id,
             try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL AS delivered
      FROM pizza_deliveries)
SELECT CAST(o.items AS BIGINT) AS items, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE d.delivered) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE d.order_id IS NOT NULL AND NOT d.delivered) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE d.order_id IS NULL) AS BIGINT) AS undispatched
FROM o LEFT JOIN d ON o.order_id = d.order_id
GROUP BY o.items
