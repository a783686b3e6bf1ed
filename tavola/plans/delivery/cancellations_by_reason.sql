-- Undelivered dispatches per normalised reason.
SELECT nullif(nullif(trim(regexp_replace(lower(cancellation), '\s+', ' ', 'g')), ''), 'null') AS reason,
       CAST(count(*) AS BIGINT) AS cancelled
FROM pizza_deliveries
WHERE try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NULL
GROUP BY 1
