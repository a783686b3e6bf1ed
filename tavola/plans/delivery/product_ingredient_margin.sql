-- Revenue of each delivered line, less the unit cost of every portion on it, by product.
WITH l AS (
  SELECT row_number() OVER () AS line, pizza_id,
         list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS exc,
         list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS ext
  FROM pizza_lines WHERE order_id IN (SELECT order_id FROM pizza_deliveries WHERE try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
), r AS (
  SELECT pizza_id, list_transform(list_filter(list_transform(string_split(coalesce(toppings, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS ids
  FROM pizza_recipes
), p AS (
  SELECT l.line, l.exc, unnest(list_concat(coalesce(r.ids, []::INTEGER[]), l.ext)) AS topping_id FROM l LEFT JOIN r ON l.pizza_id = r.pizza_id
), c AS (
  SELECT p.line, sum(coalesce(t.unit_cost, 0)) AS cost, count(*) - count(t.unit_cost) AS uncosted
  FROM p LEFT JOIN topping_costs t ON p.topping_id = t.topping_id WHERE NOT list_contains(p.exc, p.topping_id) GROUP BY p.line
), s AS (
  SELECT l.pizza_id, count(*) AS items,
         CAST(sum(CASE WHEN l.pizza_id = 1 THEN 12 ELSE 10 END + len(l.ext) + CASE WHEN list_contains(l.ext, 4) THEN 1 ELSE 0 END) AS BIGINT) AS revenue,
         CAST(coalesce(sum(c.cost), 0) AS BIGINT) AS cost, CAST(coalesce(sum(c.uncosted), 0) AS BIGINT) AS uncosted
  FROM l LEFT JOIN c ON l.line = c.line GROUP BY l.pizza_id
)
SELECT s.pizza_id, t.pizza_name, s.items, s.revenue, s.cost / 100.0::DOUBLE AS ingredient_cost, (s.revenue * 100 - s.cost) / 100.0::DOUBLE AS margin, s.uncosted
FROM s LEFT JOIN pizza_types t ON s.pizza_id = t.pizza_id
