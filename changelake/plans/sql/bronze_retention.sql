-- All rows since 2025-04-01, and of each key's older ones the newest image and the newest event.
WITH a AS (
  SELECT "table", coalesce(after_customer_id, before_customer_id) AS key, after_customer_id IS NOT NULL AS has_image, op, source_lsn AS lsn, event_ts_ms, kafka_ts FROM customer_changes
  UNION ALL
  SELECT "table", coalesce(after_order_id, before_order_id) AS key, after_order_id IS NOT NULL AS has_image, op, source_lsn AS lsn, event_ts_ms, kafka_ts FROM order_changes
  UNION ALL
  SELECT "table", coalesce(after_item_id, before_item_id) AS key, after_item_id IS NOT NULL AS has_image, op, source_lsn AS lsn, event_ts_ms, kafka_ts FROM item_changes
  UNION ALL
  SELECT "table", coalesce(after_payment_id, before_payment_id) AS key, after_payment_id IS NOT NULL AS has_image, op, source_lsn AS lsn, event_ts_ms, kafka_ts FROM payment_changes
  UNION ALL
  SELECT "table", coalesce(after_shipping_id, before_shipping_id) AS key, after_shipping_id IS NOT NULL AS has_image, op, source_lsn AS lsn, event_ts_ms, kafka_ts FROM shipping_changes
),
old AS (SELECT * FROM a WHERE kafka_ts < TIMESTAMP '2025-04-01' AND key IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "table", key ORDER BY event_ts_ms DESC NULLS LAST, lsn DESC, kafka_ts) AS event_rank,
         row_number() OVER (PARTITION BY "table", key, has_image ORDER BY event_ts_ms DESC NULLS LAST, lsn DESC, kafka_ts) AS image_rank
  FROM old
)
SELECT "table", key, op, lsn, event_ts_ms, kafka_ts FROM a WHERE kafka_ts >= TIMESTAMP '2025-04-01'
UNION ALL
SELECT DISTINCT "table", key, op, lsn, event_ts_ms, kafka_ts FROM ranked WHERE event_rank = 1 OR (has_image AND image_rank = 1)
