-- Exact distinct customers per day of order time (what the sketch estimates).
SELECT CAST(order_time AS DATE) AS day, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM pizza_lines WHERE order_time IS NOT NULL GROUP BY 1
