-- Lines and distinct orders per weekday and hour of day.
SELECT lower(dayname(order_time)) AS weekday, CAST(hour(order_time) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM pizza_lines WHERE order_time IS NOT NULL GROUP BY 1, 2
