-- Lines of delivered orders per product.
SELECT l.pizza_id, t.pizza_name, CAST(count(*) AS BIGINT) AS items
FROM pizza_lines l
LEFT JOIN pizza_types t ON l.pizza_id = t.pizza_id
WHERE l.order_id IN (SELECT order_id FROM pizza_deliveries
                     WHERE try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
GROUP BY l.pizza_id, t.pizza_name
