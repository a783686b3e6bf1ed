-- Known ingredient ids of each recipe with their 1-based place among the parsed ids.
WITH rec AS (SELECT pizza_id, list_transform(list_filter(list_transform(string_split(coalesce(toppings, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS rids FROM pizza_recipes),
slots AS (SELECT pizza_id, unnest(rids) AS ingredient_id, generate_subscripts(rids, 1) AS pos FROM rec)
SELECT s.pizza_id AS product_id, CAST(s.pos AS INTEGER) AS position, s.ingredient_id,
       t.topping_name AS ingredient_name
FROM slots s JOIN pizza_toppings t ON s.ingredient_id = t.topping_id
