-- Delivered lines with at least one parsed exclusion id and one parsed extra id.
WITH l AS (
  SELECT len(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: trim(t)),
                         lambda t: regexp_full_match(t, '[0-9]+'))) AS n_exc,
         len(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: trim(t)),
                         lambda t: regexp_full_match(t, '[0-9]+'))) AS n_ext
  FROM pizza_lines
  WHERE order_id IN (SELECT order_id FROM pizza_deliveries
                     WHERE try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
)
SELECT CAST(count(*) FILTER (WHERE n_exc > 0 AND n_ext > 0) AS BIGINT) AS items FROM l
