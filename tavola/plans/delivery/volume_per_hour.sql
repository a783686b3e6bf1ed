-- Lines per calendar hour of order time.
SELECT date_trunc('hour', order_time) AS hour_start, CAST(count(*) AS BIGINT) AS items
FROM pizza_lines WHERE order_time IS NOT NULL GROUP BY 1
