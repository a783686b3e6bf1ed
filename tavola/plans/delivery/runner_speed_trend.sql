-- Least-squares slope of speed on delivery number (by pickup time, then order id) per courier.
WITH d AS (
  SELECT order_id, runner_id,
         try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z\s]+', '', 'g'), '') AS DECIMAL(12,3)) AS distance_km,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS INTEGER) AS duration_min
  FROM pizza_deliveries
),
s AS (
  SELECT runner_id, CAST(distance_km AS DOUBLE) / duration_min AS speed,
         row_number() OVER (PARTITION BY runner_id ORDER BY pickup_time, order_id) AS k
  FROM d
  WHERE pickup_time IS NOT NULL AND runner_id IS NOT NULL AND distance_km IS NOT NULL AND duration_min > 0
)
SELECT runner_id, CAST(count(*) AS BIGINT) AS deliveries, regr_slope(speed, k) AS slope
FROM s GROUP BY runner_id HAVING count(*) >= 2
