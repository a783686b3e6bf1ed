-- Mean duration and distance over each customer's distinct delivered orders, 2 places half up.
WITH d AS (
  SELECT order_id, runner_id,
         try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z\s]+', '', 'g'), '') AS DECIMAL(12,3)) AS distance_km,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS INTEGER) AS duration_min
  FROM pizza_deliveries
),
c AS (
  SELECT DISTINCT l.customer_id, l.order_id, d.duration_min, d.distance_km
  FROM pizza_lines l JOIN d ON l.order_id = d.order_id
  WHERE d.pickup_time IS NOT NULL
), s AS (
  SELECT customer_id, sum(duration_min) AS minutes, count(duration_min) AS timed,
         sum(CAST(distance_km * 1000 AS BIGINT)) AS metres, count(distance_km) AS measured
  FROM c GROUP BY customer_id
)
SELECT customer_id,
       CASE WHEN timed > 0 THEN CAST((200 * minutes + timed) // (2 * timed) AS DOUBLE) / 100 END AS avg_duration_min,
       CASE WHEN measured > 0 THEN CAST((200 * metres + 1000 * measured) // (2000 * measured) AS DOUBLE) / 100 END AS avg_distance_km
FROM s
