-- Assigned and delivered dispatches per courier and the delivered share in percent.
WITH d AS (
  SELECT order_id, runner_id,
         try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z\s]+', '', 'g'), '') AS DECIMAL(12,3)) AS distance_km,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS INTEGER) AS duration_min
  FROM pizza_deliveries
),
c AS (SELECT runner_id, count(*) AS assigned, count(pickup_time) AS delivered
      FROM d WHERE runner_id IS NOT NULL GROUP BY runner_id)
SELECT runner_id, CAST(assigned AS BIGINT) AS assigned, CAST(delivered AS BIGINT) AS delivered,
       CAST((20000 * delivered + assigned) // (2 * assigned) AS DOUBLE) / 100 AS success_pct
FROM c
