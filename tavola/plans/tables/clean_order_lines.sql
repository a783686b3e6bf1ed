-- Lines with parsed id lists and line numbers per order.
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY pizza_id NULLS LAST, exclusions NULLS LAST, extras NULLS LAST, order_time NULLS LAST, received_at NULLS LAST, customer_id NULLS LAST) AS INTEGER) AS line_no,
       customer_id, pizza_id, list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS exclusion_ids, list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS INTEGER)) AS extra_ids,
       order_time, received_at
FROM pizza_lines
