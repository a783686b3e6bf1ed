-- One row per courier with work, success share, mean speed and mean valid rating.
WITH d AS (
  SELECT order_id, runner_id,
         try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z\s]+', '', 'g'), '') AS DECIMAL(12,3)) AS distance_km,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS INTEGER) AS duration_min
  FROM pizza_deliveries
),
w AS (
  SELECT runner_id, count(*) AS assigned, count(pickup_time) AS delivered,
         avg(CASE WHEN pickup_time IS NOT NULL AND duration_min > 0 AND distance_km IS NOT NULL
                  THEN CAST(distance_km AS DOUBLE) / duration_min END) AS avg_km_per_min
  FROM d WHERE runner_id IS NOT NULL GROUP BY runner_id
), r AS (
  SELECT runner_id, avg(rating) AS avg_rating
  FROM (SELECT DISTINCT order_id, runner_id, rating FROM runner_ratings WHERE rating BETWEEN 1 AND 5) x
  GROUP BY runner_id
)
SELECT c.runner_id, c.registration_date,
       CAST(coalesce(w.assigned, 0) AS BIGINT) AS assigned,
       CAST(coalesce(w.delivered, 0) AS BIGINT) AS delivered,
       CASE WHEN coalesce(w.assigned, 0) > 0
            THEN CAST((20000 * w.delivered + w.assigned) // (2 * w.assigned) AS DOUBLE) / 100 END AS success_pct,
       w.avg_km_per_min, CAST(r.avg_rating AS DOUBLE) AS avg_rating
FROM couriers c LEFT JOIN w ON c.runner_id = w.runner_id LEFT JOIN r ON c.runner_id = r.runner_id
