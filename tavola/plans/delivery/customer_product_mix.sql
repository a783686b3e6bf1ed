-- Lines per customer and product, all lines counted.
SELECT l.customer_id, l.pizza_id, t.pizza_name, CAST(count(*) AS BIGINT) AS items
FROM pizza_lines l LEFT JOIN pizza_types t ON l.pizza_id = t.pizza_id
GROUP BY l.customer_id, l.pizza_id, t.pizza_name
