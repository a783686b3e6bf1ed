-- Each contradiction between lines, dispatches, couriers and ratings, one SELECT for each issue.
WITH d AS (SELECT order_id, runner_id, try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS t FROM pizza_deliveries)
SELECT order_id, 'no_dispatch' AS issue FROM pizza_lines WHERE order_id NOT IN (SELECT order_id FROM d)
UNION SELECT order_id, 'no_lines' FROM d WHERE order_id NOT IN (SELECT order_id FROM pizza_lines)
UNION SELECT order_id, 'no_courier' FROM d WHERE t IS NOT NULL AND runner_id IS NULL
UNION SELECT order_id, 'unknown_courier' FROM d WHERE runner_id IS NOT NULL AND runner_id NOT IN (SELECT runner_id FROM couriers)
UNION SELECT order_id, 'early_pickup' FROM d JOIN (SELECT order_id, min(order_time) AS o FROM pizza_lines GROUP BY order_id) USING (order_id) WHERE t < o
UNION SELECT order_id, 'rated_undelivered' FROM d JOIN runner_ratings r USING (order_id) WHERE t IS NULL AND rating IS NOT NULL
UNION SELECT order_id, 'wrong_rating_courier' FROM d JOIN runner_ratings r USING (order_id) WHERE r.runner_id IS DISTINCT FROM d.runner_id
UNION SELECT order_id, 'rating_without_dispatch' FROM runner_ratings WHERE order_id NOT IN (SELECT order_id FROM d)
