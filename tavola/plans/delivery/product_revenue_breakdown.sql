-- Delivered lines per product with base, extras and surcharge revenue.
SELECT l.pizza_id, t.pizza_name, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(CASE WHEN l.pizza_id = 1 THEN 12 ELSE 10 END) AS BIGINT) AS base_revenue,
       CAST(sum(len(list_transform(list_filter(list_transform(string_split(coalesce(l.extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)))) AS BIGINT) AS extras_revenue,
       CAST(sum(CASE WHEN list_contains(list_transform(list_filter(list_transform(string_split(coalesce(l.extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)), 4) THEN 1 ELSE 0 END) AS BIGINT) AS surcharge
FROM pizza_lines l LEFT JOIN pizza_types t ON l.pizza_id = t.pizza_id
WHERE l.order_id IN (SELECT order_id FROM pizza_deliveries WHERE try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
GROUP BY l.pizza_id, t.pizza_name
