-- The report of all rows at once, and whether a day differs from the report of what came before December 2025.
WITH x AS (SELECT TIMESTAMP '2025-12-01' AS cut UNION ALL SELECT TIMESTAMP '2999-01-01'),
o AS (SELECT cut, order_id, min(customer_id) AS customer_id, count(*) AS items, min(order_time) AS order_time
      FROM x JOIN pizza_lines ON received_at < cut GROUP BY ALL),
d AS (SELECT cut, order_id, runner_id, try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup_time FROM x JOIN dispatch_feed ON received_at < cut),
s AS (SELECT cut, order_id, min(rating) AS rating FROM x JOIN rating_feed ON rated_at < cut WHERE rating BETWEEN 1 AND 5 GROUP BY ALL),
r AS (SELECT cut, order_id, CAST(order_time AS DATE) AS day, customer_id, runner_id, items, order_time, pickup_time, rating
      FROM o JOIN d USING (cut, order_id) LEFT JOIN s USING (cut, order_id) WHERE order_time IS NOT NULL AND pickup_time IS NOT NULL),
h AS (SELECT cut, day, list(row(order_id, customer_id, runner_id, items, order_time, pickup_time, rating) ORDER BY order_id) AS held FROM r GROUP BY ALL)
SELECT r.order_id, r.day, customer_id, runner_id, items, order_time, pickup_time, rating, b.held IS DISTINCT FROM a.held AS refreshed
FROM r JOIN h b ON b.day = r.day AND b.cut = r.cut LEFT JOIN h a ON a.day = r.day AND a.cut < r.cut
WHERE r.cut > TIMESTAMP '2026-12-31'
