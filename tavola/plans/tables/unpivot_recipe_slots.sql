-- Every comma piece of each recipe, trimmed, with its 1-based slot.
WITH p AS (SELECT pizza_id, string_split(toppings, ',') AS pieces FROM pizza_recipes)
SELECT pizza_id, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS slot, trim(unnest(pieces)) AS value
FROM p
