-- Every order line is one pizza.
SELECT CAST(count(*) AS BIGINT) AS items FROM pizza_lines
