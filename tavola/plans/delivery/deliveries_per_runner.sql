-- Delivered dispatches (pickup time parses) per courier.
SELECT runner_id, CAST(count(*) AS BIGINT) AS delivered
FROM pizza_deliveries
WHERE runner_id IS NOT NULL
  AND try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY runner_id
