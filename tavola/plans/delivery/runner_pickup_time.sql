-- Mean whole minutes from the order's earliest time to pickup, per pizza and per order.
WITH d AS (
  SELECT order_id, runner_id,
         try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z\s]+', '', 'g'), '') AS DECIMAL(12,3)) AS distance_km,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS INTEGER) AS duration_min
  FROM pizza_deliveries
),
o AS (SELECT order_id, count(*) AS items, min(order_time) AS order_time FROM pizza_lines GROUP BY order_id),
w AS (
  SELECT d.runner_id, o.items, date_sub('minute', o.order_time, d.pickup_time) AS wait
  FROM o JOIN d ON o.order_id = d.order_id
  WHERE d.pickup_time IS NOT NULL AND o.order_time IS NOT NULL AND d.runner_id IS NOT NULL
)
SELECT runner_id, CAST(sum(wait * items) AS DOUBLE) / CAST(sum(items) AS DOUBLE) AS avg_min_per_item,
       CAST(sum(wait) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_min_per_order
FROM w GROUP BY runner_id
