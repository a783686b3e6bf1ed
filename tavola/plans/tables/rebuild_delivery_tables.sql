-- Rows and distinct orders that each rebuilt table must hold.
WITH recipe AS (SELECT pizza_id, list_transform(list_filter(list_transform(string_split(coalesce(toppings, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS ids FROM pizza_recipes),
line AS (SELECT row_number() OVER () AS line, order_id, pizza_id,
                list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS excluded,
                list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS extra
         FROM pizza_lines),
carried AS (SELECT DISTINCT line, order_id, excluded, unnest(list_concat(coalesce(ids, []::INTEGER[]), extra)) AS id
            FROM line LEFT JOIN recipe USING (pizza_id)),
kept AS (SELECT * FROM carried WHERE id IN (SELECT topping_id FROM pizza_toppings) AND NOT list_contains(excluded, id)),
rated AS (SELECT DISTINCT order_id, runner_id FROM runner_ratings WHERE rating IS NULL OR rating BETWEEN 1 AND 5)
SELECT 'recipe_ingredients' AS table_name, count(*) AS rows, NULL::BIGINT AS orders
FROM (SELECT unnest(ids) AS id FROM recipe) WHERE id IN (SELECT topping_id FROM pizza_toppings)
UNION ALL SELECT 'resolved_lines', count(*), count(DISTINCT order_id) FROM pizza_lines
UNION ALL SELECT 'line_ingredients', count(*), count(DISTINCT order_id) FROM kept
UNION ALL SELECT 'delivery_ratings', count(*), count(DISTINCT order_id) FROM rated
UNION ALL SELECT 'delivery_report', count(*), count(DISTINCT order_id) FROM pizza_deliveries
WHERE try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL AND order_id IN (SELECT order_id FROM pizza_lines)
