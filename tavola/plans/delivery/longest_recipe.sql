-- Most ids parsed from one recipe.
SELECT CAST(max(len(list_transform(list_filter(list_transform(string_split(coalesce(toppings, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)))) AS INTEGER) AS max_ingredients FROM pizza_recipes
