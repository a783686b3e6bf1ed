-- One row per delivered order with lines.
WITH o AS (
  SELECT order_id, min(customer_id) AS customer_id, count(*) AS items, min(order_time) AS order_time
  FROM pizza_lines GROUP BY order_id
), d AS (
  SELECT order_id, runner_id,
         try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z\s]+', '', 'g'), '') AS DECIMAL(12,3)) AS distance_km,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS INTEGER) AS duration_min
  FROM pizza_deliveries
), r AS (
  SELECT DISTINCT order_id, runner_id, rating FROM runner_ratings WHERE rating BETWEEN 1 AND 5
)
SELECT o.customer_id, o.order_id, d.runner_id, r.rating, o.order_time, d.pickup_time,
       date_sub('minute', o.order_time, d.pickup_time) AS pickup_minutes,
       d.duration_min, d.distance_km,
       CASE WHEN d.duration_min > 0 AND d.distance_km IS NOT NULL
            THEN CAST((200 * CAST(d.distance_km * 1000 AS BIGINT) + 1000 * d.duration_min)
                      // (2000 * d.duration_min) AS DOUBLE) / 100 END AS km_per_min,
       CAST(o.items AS BIGINT) AS items
FROM o JOIN d ON o.order_id = d.order_id
LEFT JOIN r ON r.order_id = d.order_id AND r.runner_id = d.runner_id
WHERE d.pickup_time IS NOT NULL
