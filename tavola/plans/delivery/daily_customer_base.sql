-- Customers active on each date, compared with those of the day before.
WITH v AS (SELECT DISTINCT customer_id, CAST(order_time AS DATE) AS d FROM pizza_lines WHERE order_time IS NOT NULL),
c AS (SELECT CAST(g.d AS DATE) AS day FROM (SELECT min(d) AS a, max(d) AS b FROM v), unnest(generate_series(a, b, INTERVAL 1 DAY)) g(d)),
a AS (SELECT DISTINCT customer_id, d + CAST(k AS INT) AS day FROM v, range(30) r(k)),
f AS (SELECT customer_id, min(d) AS first_day FROM v GROUP BY ALL),
e AS (SELECT coalesce(t.day, y.day + 1) AS day, t.customer_id IS NOT NULL AS today, y.customer_id IS NOT NULL AS before,
             coalesce(t.customer_id, y.customer_id) AS customer_id
      FROM a t FULL JOIN a y ON y.customer_id = t.customer_id AND y.day + 1 = t.day)
SELECT c.day, count(*) FILTER (today) AS active_customers, count(*) FILTER (today AND first_day = c.day) AS new_customers,
       count(*) FILTER (today AND NOT before AND first_day < c.day) AS returned_customers, count(*) FILTER (before AND NOT today) AS lapsed_customers
FROM c LEFT JOIN e ON e.day = c.day LEFT JOIN f USING (customer_id) GROUP BY c.day
