-- Rows per delivery table, every row kept.
SELECT 'pizza_lines' AS "table", CAST(count(*) AS BIGINT) AS rows FROM pizza_lines
UNION ALL SELECT 'pizza_deliveries', CAST(count(*) AS BIGINT) FROM pizza_deliveries
UNION ALL SELECT 'couriers', CAST(count(*) AS BIGINT) FROM couriers
UNION ALL SELECT 'runner_ratings', CAST(count(*) AS BIGINT) FROM runner_ratings
UNION ALL SELECT 'pizza_types', CAST(count(*) AS BIGINT) FROM pizza_types
UNION ALL SELECT 'pizza_recipes', CAST(count(*) AS BIGINT) FROM pizza_recipes
UNION ALL SELECT 'pizza_toppings', CAST(count(*) AS BIGINT) FROM pizza_toppings
