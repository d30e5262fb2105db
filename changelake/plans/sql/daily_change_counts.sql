-- Rows and distinct events per table, operation and UTC day.
WITH a AS (SELECT 'customers' AS "table", op, event_ts_ms, source_lsn, kafka_ts, coalesce(after_customer_id, before_customer_id) AS key, source_schema, source_table FROM customer_changes
  UNION ALL SELECT 'orders', op, event_ts_ms, source_lsn, kafka_ts, coalesce(after_order_id, before_order_id), source_schema, source_table FROM order_changes
  UNION ALL SELECT 'items', op, event_ts_ms, source_lsn, kafka_ts, coalesce(after_item_id, before_item_id), source_schema, source_table FROM item_changes
  UNION ALL SELECT 'payments', op, event_ts_ms, source_lsn, kafka_ts, coalesce(after_payment_id, before_payment_id), source_schema, source_table FROM payment_changes
  UNION ALL SELECT 'shippings', op, event_ts_ms, source_lsn, kafka_ts, coalesce(after_shipping_id, before_shipping_id), source_schema, source_table FROM shipping_changes)
SELECT "table", op, CAST(make_timestamp(event_ts_ms * 1000) AS DATE) AS day, count(*) AS "rows", count(DISTINCT source_lsn) AS events
FROM a GROUP BY ALL
