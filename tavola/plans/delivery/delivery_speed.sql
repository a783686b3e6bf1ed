-- Kilometres per minute of delivered dispatches, 2 places half up, NULL for 0 or unknown values.
WITH d AS (
  SELECT order_id, runner_id,
         try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z\s]+', '', 'g'), '') AS DECIMAL(12,3)) AS distance_km,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS INTEGER) AS duration_min
  FROM pizza_deliveries
)
SELECT runner_id, order_id,
       CASE WHEN duration_min > 0 AND distance_km IS NOT NULL
            THEN CAST((200 * CAST(distance_km * 1000 AS BIGINT) + 1000 * duration_min)
                      // (2000 * duration_min) AS DOUBLE) / 100 END AS km_per_min
FROM d WHERE pickup_time IS NOT NULL
