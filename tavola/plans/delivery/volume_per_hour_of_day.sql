-- Lines per hour of day over all dates.
SELECT CAST(hour(order_time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS items
FROM pizza_lines WHERE order_time IS NOT NULL GROUP BY 1
