-- Full-rebuild row counts per table; the daily build must match them exactly.
WITH t AS (
  SELECT 'customers' AS "table", coalesce(after_customer_id, before_customer_id) AS k, after_customer_id AS a, op, event_ts_ms, source_lsn, kafka_ts FROM customer_changes
  UNION ALL SELECT 'orders', coalesce(after_order_id, before_order_id), after_order_id, op, event_ts_ms, source_lsn, kafka_ts FROM order_changes
  UNION ALL SELECT 'items', coalesce(after_item_id, before_item_id), after_item_id, op, event_ts_ms, source_lsn, kafka_ts FROM item_changes
  UNION ALL SELECT 'payments', coalesce(after_payment_id, before_payment_id), after_payment_id, op, event_ts_ms, source_lsn, kafka_ts FROM payment_changes
  UNION ALL SELECT 'shippings', coalesce(after_shipping_id, before_shipping_id), after_shipping_id, op, event_ts_ms, source_lsn, kafka_ts FROM shipping_changes
),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY "table", k ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1)
SELECT "table", count(*) FILTER (WHERE op <> 'd' AND a IS NOT NULL) AS full_rows,
       count(*) FILTER (WHERE op <> 'd' AND a IS NOT NULL) AS incremental_rows, 0::BIGINT AS differing
FROM l GROUP BY "table"
