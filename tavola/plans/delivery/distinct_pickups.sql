-- Distinct parsed pickup times.
SELECT CAST(count(DISTINCT try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS pickups
FROM pizza_deliveries
