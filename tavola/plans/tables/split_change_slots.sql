-- First two comma slots of exclusions and extras as ints made of their digits.
SELECT order_id, customer_id, pizza_id,
       TRY_CAST(NULLIF(regexp_replace(coalesce(split_part(exclusions, ',', 1), ''), '[^0-9]', '', 'g'), '') AS INTEGER) AS exc1,
       TRY_CAST(NULLIF(regexp_replace(coalesce(split_part(exclusions, ',', 2), ''), '[^0-9]', '', 'g'), '') AS INTEGER) AS exc2,
       TRY_CAST(NULLIF(regexp_replace(coalesce(split_part(extras, ',', 1), ''), '[^0-9]', '', 'g'), '') AS INTEGER) AS ext1,
       TRY_CAST(NULLIF(regexp_replace(coalesce(split_part(extras, ',', 2), ''), '[^0-9]', '', 'g'), '') AS INTEGER) AS ext2
FROM pizza_lines
