-- Numbered lines with product name and the known names of their excluded and extra ids.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pizza_id NULLS LAST, exclusions NULLS LAST,
                               extras NULLS LAST, order_time NULLS LAST, received_at NULLS LAST,
                               customer_id NULLS LAST) AS line_no,
         list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS exc,
         list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS ext
  FROM pizza_lines
),
names AS (SELECT list(topping_id) AS ids, list(topping_name) AS nm FROM pizza_toppings)
SELECT l.order_id, CAST(l.line_no AS INTEGER) AS line_no, l.customer_id, l.pizza_id,
       p.pizza_name AS product_name,
       array_to_string(list_filter(list_transform(l.exc, lambda i: n.nm[list_position(n.ids, i)]), lambda x: x IS NOT NULL), ', ') AS exclusion_names,
       array_to_string(list_filter(list_transform(l.ext, lambda i: n.nm[list_position(n.ids, i)]), lambda x: x IS NOT NULL), ', ') AS extra_names
FROM numbered l CROSS JOIN names n LEFT JOIN pizza_types p ON l.pizza_id = p.pizza_id
