-- Row count, key count and newest update of each of the five snapshots.
WITH t AS (
  SELECT 'customers' AS "table", after_customer_id AS k, event_ts_ms FROM customer_changes WHERE after_customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after_customer_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1
  UNION ALL
  SELECT 'orders', after_order_id, event_ts_ms FROM order_changes WHERE after_order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1
  UNION ALL
  SELECT 'items', after_item_id, event_ts_ms FROM item_changes WHERE after_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after_item_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1
  UNION ALL
  SELECT 'payments', after_payment_id, event_ts_ms FROM payment_changes WHERE after_payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after_payment_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1
  UNION ALL
  SELECT 'shippings', after_shipping_id, event_ts_ms FROM shipping_changes WHERE after_shipping_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after_shipping_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1
)
SELECT "table", count(*) AS "rows", count(DISTINCT k) AS keys, make_timestamp(max(event_ts_ms) * 1000) AS max_updated_at
FROM t GROUP BY "table"
