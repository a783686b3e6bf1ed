-- Frequent sets of extras; every set grows by an extra with a higher id while it stays frequent.
WITH RECURSIVE p AS (SELECT rowid_ AS line, TRY_CAST(trim(x) AS INT) AS id
                     FROM (SELECT row_number() OVER () AS rowid_, extras FROM pizza_lines), unnest(string_split(extras, ',')) u(x)
                     WHERE regexp_full_match(trim(x), '[0-9]+')),
b AS (SELECT ids, count(*) AS items FROM (SELECT line, list_sort(list(DISTINCT id)) AS ids FROM p WHERE id IN (SELECT topping_id FROM pizza_toppings) GROUP BY line) GROUP BY ids),
t AS (SELECT 0.005 * sum(items) AS least FROM b),
s AS (SELECT [id] AS ids FROM (SELECT unnest(ids) AS id, items FROM b) GROUP BY id HAVING sum(items) >= (SELECT least FROM t)
      UNION ALL
      SELECT list_append(g.ids, g.id) AS ids
      FROM (SELECT s.ids, o.topping_id AS id FROM s JOIN pizza_toppings o ON o.topping_id > s.ids[-1]) g JOIN b ON list_has_all(b.ids, list_append(g.ids, g.id))
      GROUP BY g.ids, g.id HAVING sum(items) >= (SELECT least FROM t))
SELECT array_to_string(s.ids, ',') AS ingredient_ids,
       (SELECT string_agg(topping_name, ', ' ORDER BY topping_id) FROM pizza_toppings WHERE list_contains(s.ids, topping_id)) AS ingredient_names,
       len(s.ids) AS size, sum(items) AS items
FROM s JOIN b ON list_has_all(b.ids, s.ids) WHERE len(s.ids) > 1 GROUP BY s.ids
