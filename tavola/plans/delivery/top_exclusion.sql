-- The known ingredient named most often among all lines' exclusions, ties to the lowest id.
WITH ids AS (SELECT unnest(list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER))) AS ingredient_id FROM pizza_lines)
SELECT t.topping_id AS ingredient_id, t.topping_name AS ingredient_name, CAST(count(*) AS BIGINT) AS times
FROM ids JOIN pizza_toppings t ON ids.ingredient_id = t.topping_id
GROUP BY 1, 2
ORDER BY times DESC, ingredient_id
LIMIT 1
