-- Ratings whose rating is NULL or 1..5, copies kept.
SELECT order_id, runner_id, rating FROM runner_ratings
WHERE rating IS NULL OR rating BETWEEN 1 AND 5
