-- Recipe ingredients after appending product 13 'Supreme' with ingredients 1..12 (when 13 is free).
WITH recipes AS (
  SELECT pizza_id, toppings FROM pizza_recipes
  UNION ALL
  SELECT 13, '1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12'
  WHERE NOT EXISTS (SELECT 1 FROM pizza_types WHERE pizza_id = 13)
    AND NOT EXISTS (SELECT 1 FROM pizza_recipes WHERE pizza_id = 13)
), rec AS (SELECT pizza_id, list_transform(list_filter(list_transform(string_split(coalesce(toppings, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS rids FROM recipes),
slots AS (SELECT pizza_id, unnest(rids) AS ingredient_id, generate_subscripts(rids, 1) AS pos FROM rec)
SELECT s.pizza_id AS product_id, CAST(s.pos AS INTEGER) AS position, s.ingredient_id,
       t.topping_name AS ingredient_name
FROM slots s JOIN pizza_toppings t ON s.ingredient_id = t.topping_id
