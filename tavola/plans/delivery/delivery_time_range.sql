-- Shortest, longest and range of durations of delivered orders that have lines.
WITH d AS (
  SELECT order_id, runner_id,
         try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z\s]+', '', 'g'), '') AS DECIMAL(12,3)) AS distance_km,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS INTEGER) AS duration_min
  FROM pizza_deliveries
)
SELECT CAST(min(duration_min) AS BIGINT) AS min_minutes, CAST(max(duration_min) AS BIGINT) AS max_minutes,
       CAST(max(duration_min) - min(duration_min) AS BIGINT) AS range_minutes
FROM d
WHERE pickup_time IS NOT NULL AND order_id IN (SELECT order_id FROM pizza_lines)
