-- Shifts of each courier: a pickup 4 hours or more after the one before starts a new one.
WITH t AS (SELECT order_id, runner_id, try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS p,
                  coalesce(TRY_CAST(nullif(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS INT), 0) AS m,
                  TRY_CAST(nullif(regexp_replace(distance, '[A-Za-z\s]+', '', 'g'), '') AS DECIMAL(12,3)) AS km
           FROM pizza_deliveries WHERE runner_id IS NOT NULL),
s AS (SELECT *, CASE WHEN p - lag(p) OVER w < INTERVAL 4 HOUR THEN 0 ELSE 1 END AS starts
      FROM t WHERE p IS NOT NULL WINDOW w AS (PARTITION BY runner_id ORDER BY p, order_id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY runner_id ORDER BY p, order_id ROWS UNBOUNDED PRECEDING) AS shift FROM s)
SELECT runner_id, min(p) AS shift_start, max(p + to_minutes(m)) AS shift_end, count(*) AS trips,
       CAST(coalesce(sum(km), 0) AS DOUBLE) AS distance_km, CAST(round(coalesce(sum(km), 0) * 0.30, 2) AS DOUBLE) AS pay
FROM n GROUP BY runner_id, shift
