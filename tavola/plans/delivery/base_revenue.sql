-- Base prices of delivered lines.
SELECT CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS BIGINT) AS revenue
FROM pizza_lines WHERE order_id IN (SELECT order_id FROM pizza_deliveries WHERE try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
