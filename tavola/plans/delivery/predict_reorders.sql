-- Share of like customers, at six earlier dates, who ordered again within 30 days.
WITH v AS (SELECT DISTINCT customer_id, CAST(order_time AS DATE) AS d FROM pizza_lines WHERE order_time IS NOT NULL),
k AS (SELECT customer_id, s, max(d) FILTER (d < s) AS last, count(*) FILTER (d < s AND d >= s - 90) AS recent, count(*) FILTER (d >= s) > 0 AS ordered
      FROM v, (SELECT DATE '2025-12-02' - 30 * CAST(b AS INT) AS s FROM range(7) r(b)) WHERE d < s + 30 GROUP BY ALL),
a AS (SELECT customer_id, s, ordered, floor(log2(s - last)) AS away, least(recent, 12) AS recent FROM k WHERE last IS NOT NULL),
p AS (SELECT * FROM a WHERE s < DATE '2025-12-02'),
t AS (SELECT coalesce(avg(CAST(ordered AS INT)), 0.5) AS share FROM p),
g AS (SELECT away, recent, count(*) AS n, count(*) FILTER (ordered) AS back FROM p GROUP BY ALL)
SELECT customer_id, ordered, (coalesce(back, 0) + 10 * share) / (coalesce(n, 0) + 10) AS probability
FROM t, a LEFT JOIN g USING (away, recent) WHERE s = DATE '2025-12-02'
