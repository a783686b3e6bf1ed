-- Number of products whose recipe names each known ingredient.
WITH rec AS (SELECT pizza_id, list_transform(list_filter(list_transform(string_split(coalesce(toppings, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS rids FROM pizza_recipes),
slots AS (SELECT pizza_id, unnest(rids) AS ingredient_id FROM rec)
SELECT t.topping_id AS ingredient_id, t.topping_name AS ingredient_name,
       CAST(count(DISTINCT s.pizza_id) AS BIGINT) AS recipes
FROM slots s JOIN pizza_toppings t ON s.ingredient_id = t.topping_id
GROUP BY 1, 2
