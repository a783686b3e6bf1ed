-- Base prices plus 1 per parsed extra id of delivered lines.
SELECT CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END + len(list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)))) AS BIGINT) AS revenue
FROM pizza_lines WHERE order_id IN (SELECT order_id FROM pizza_deliveries WHERE try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
