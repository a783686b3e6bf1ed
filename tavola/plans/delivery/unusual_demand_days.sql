-- Pizzas of each date against the same weekday in the 8 weeks before and after.
WITH n AS (SELECT CAST(order_time AS DATE) AS d, count(*) AS n FROM pizza_lines WHERE order_time IS NOT NULL GROUP BY ALL),
c AS (SELECT CAST(g.d AS DATE) AS day, coalesce(n.n, 0) AS items
      FROM (SELECT min(d) AS a, max(d) AS b FROM n), unnest(generate_series(a, b, INTERVAL 1 DAY)) g(d) LEFT JOIN n ON n.d = g.d),
e AS (SELECT c.day, c.items, median(o.items) AS expected
      FROM c LEFT JOIN c o ON o.day <> c.day AND abs(o.day - c.day) <= 56 AND (o.day - c.day) % 7 = 0 GROUP BY ALL),
m AS (SELECT median(abs(items - expected)) AS m FROM e)
SELECT day, items, expected, (items - expected) / nullif(1.4826 * m, 0) AS score, coalesce(abs((items - expected) / nullif(1.4826 * m, 0)) > 3.5, false) AS unusual
FROM e, m
