-- At every moment at which an order is placed, and at midnight, how many orders are open.
WITH o AS (SELECT order_id, min(order_time) AS s FROM pizza_lines GROUP BY ALL),
w AS (SELECT s, try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS e FROM o JOIN pizza_deliveries USING (order_id)),
v AS (SELECT * FROM w WHERE s < e),
m AS (SELECT s AS moment FROM v UNION
      SELECT d FROM v, unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) g(d)),
c AS (SELECT moment, count(*) AS n FROM m JOIN v ON v.s <= moment AND moment < v.e GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, max(n) AS peak_orders, arg_min(moment, (-n, moment)) AS peak_at FROM c GROUP BY day
