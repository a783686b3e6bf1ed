-- Largest line count of a delivered order.
SELECT CAST(max(n) AS BIGINT) AS max_items
FROM (SELECT order_id, count(*) AS n FROM pizza_lines GROUP BY order_id) o
WHERE order_id IN (SELECT order_id FROM pizza_deliveries
                   WHERE try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
