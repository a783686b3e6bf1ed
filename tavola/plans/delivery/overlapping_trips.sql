-- Pairs of one courier's trips that ran at the same time.
WITH t AS (SELECT order_id, runner_id, try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS s,
                  TRY_CAST(nullif(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS INT) AS m
           FROM pizza_deliveries WHERE runner_id IS NOT NULL),
u AS (SELECT order_id, runner_id, s, s + to_minutes(m) AS e FROM t WHERE s IS NOT NULL AND m > 0)
SELECT a.order_id AS order_a, b.order_id AS order_b, runner_id, date_diff('second', greatest(a.s, b.s), least(a.e, b.e)) AS overlap_seconds
FROM u a JOIN u b USING (runner_id) WHERE a.order_id < b.order_id AND a.s < b.e AND b.s < a.e
