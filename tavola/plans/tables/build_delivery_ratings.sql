-- One valid rating (1..5 or NULL) per rated dispatch.
SELECT DISTINCT order_id, runner_id, rating
FROM runner_ratings
WHERE rating IS NULL OR rating BETWEEN 1 AND 5
