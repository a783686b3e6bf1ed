-- Typed dispatch rows.
SELECT order_id, runner_id,
       try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup_time,
       TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z\s]+', '', 'g'), '') AS DECIMAL(12,3)) AS distance_km,
       TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS INTEGER) AS duration_min,
       CASE WHEN trim(cancellation) IN ('', 'null') THEN NULL ELSE trim(cancellation) END AS cancellation,
       try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL AS delivered
FROM pizza_deliveries
