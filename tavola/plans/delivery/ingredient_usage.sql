-- Total known-ingredient quantity over lines of delivered orders.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pizza_id NULLS LAST, exclusions NULLS LAST,
                               extras NULLS LAST, order_time NULLS LAST, received_at NULLS LAST,
                               customer_id NULLS LAST) AS line_no,
         list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS exc,
         list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS ext
  FROM pizza_lines
), rec AS (SELECT pizza_id, list_transform(list_filter(list_transform(string_split(coalesce(toppings, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS rids FROM pizza_recipes), carried AS (
  SELECT l.order_id, l.line_no, l.customer_id, l.pizza_id, l.exc,
         unnest(list_concat(coalesce(r.rids, []::INTEGER[]), l.ext)) AS ingredient_id
  FROM numbered l LEFT JOIN rec r ON l.pizza_id = r.pizza_id
), q AS (
  SELECT c.order_id, c.line_no, c.customer_id, c.pizza_id, c.ingredient_id,
         t.topping_name AS ingredient_name, count(*) AS quantity
  FROM carried c JOIN pizza_toppings t ON c.ingredient_id = t.topping_id
  WHERE NOT list_contains(c.exc, c.ingredient_id)
  GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT ingredient_id, ingredient_name, CAST(sum(quantity) AS BIGINT) AS quantity
FROM q WHERE order_id IN (SELECT order_id FROM pizza_deliveries WHERE try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
GROUP BY 1, 2
