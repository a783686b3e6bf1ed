-- Pizzas by product and day, with the mean of the same weekday over the eight weeks before.
WITH n AS (SELECT pizza_id, CAST(order_time AS DATE) AS day, count(*) AS items FROM pizza_lines
           WHERE order_time IS NOT NULL GROUP BY ALL),
c AS (SELECT pizza_id, CAST(d AS DATE) AS day FROM pizza_types, range(DATE '2025-12-04', DATE '2026-01-01', INTERVAL 1 DAY) r(d))
SELECT pizza_id, day,
       coalesce((SELECT sum(items) FROM n WHERE n.pizza_id = c.pizza_id AND n.day = c.day), 0)::BIGINT AS actual,
       coalesce((SELECT sum(items) FROM n WHERE n.pizza_id = c.pizza_id AND dayofweek(n.day) = dayofweek(c.day)
                 AND n.day >= DATE '2025-10-09' AND n.day < DATE '2025-12-04'), 0) / 8.0::DOUBLE AS forecast
FROM c
