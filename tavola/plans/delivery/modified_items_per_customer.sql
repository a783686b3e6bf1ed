-- Delivered lines per customer with at least one parsed exclusion or extra id, and without.
WITH l AS (
  SELECT customer_id,
         len(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: trim(t)),
                         lambda t: regexp_full_match(t, '[0-9]+'))) AS n_exc,
         len(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: trim(t)),
                         lambda t: regexp_full_match(t, '[0-9]+'))) AS n_ext
  FROM pizza_lines
  WHERE order_id IN (SELECT order_id FROM pizza_deliveries
                     WHERE try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
)
SELECT customer_id, CASE WHEN n_exc > 0 OR n_ext > 0 THEN 'modified' ELSE 'unmodified' END AS status,
       CAST(count(*) AS BIGINT) AS items
FROM l GROUP BY 1, 2
