-- Distinct orders among the lines.
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM pizza_lines
