-- Mean whole minutes from order to pickup per order size.
WITH d AS (
  SELECT order_id, runner_id,
         try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z\s]+', '', 'g'), '') AS DECIMAL(12,3)) AS distance_km,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS INTEGER) AS duration_min
  FROM pizza_deliveries
),
o AS (SELECT order_id, count(*) AS items, min(order_time) AS order_time FROM pizza_lines GROUP BY order_id)
SELECT CAST(o.items AS BIGINT) AS items,
       CAST(sum(date_sub('minute', o.order_time, d.pickup_time)) AS DOUBLE) / count(*) AS avg_minutes
FROM o JOIN d ON o.order_id = d.order_id
WHERE d.pickup_time IS NOT NULL AND o.order_time IS NOT NULL
GROUP BY o.items
