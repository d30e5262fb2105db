-- Per table and event day: events, those published over an hour late, worst lag.
WITH a AS (SELECT 'customers' AS "table", op, event_ts_ms, source_lsn, kafka_ts, coalesce(after_customer_id, before_customer_id) AS key, source_schema, source_table FROM customer_changes
  UNION ALL SELECT 'orders', op, event_ts_ms, source_lsn, kafka_ts, coalesce(after_order_id, before_order_id), source_schema, source_table FROM order_changes
  UNION ALL SELECT 'items', op, event_ts_ms, source_lsn, kafka_ts, coalesce(after_item_id, before_item_id), source_schema, source_table FROM item_changes
  UNION ALL SELECT 'payments', op, event_ts_ms, source_lsn, kafka_ts, coalesce(after_payment_id, before_payment_id), source_schema, source_table FROM payment_changes
  UNION ALL SELECT 'shippings', op, event_ts_ms, source_lsn, kafka_ts, coalesce(after_shipping_id, before_shipping_id), source_schema, source_table FROM shipping_changes),
f AS (SELECT "table", source_lsn, min(kafka_ts) AS k, arg_min(event_ts_ms, kafka_ts) AS ts FROM a WHERE event_ts_ms IS NOT NULL GROUP BY ALL),
l AS (SELECT "table", CAST(make_timestamp(ts * 1000) AS DATE) AS day, epoch_us(k) // 1000 - ts AS lag FROM f)
SELECT "table", day, count(*) AS events, count(*) FILTER (WHERE lag > 3600000) AS late, max(lag) AS max_lag_ms
FROM l GROUP BY ALL
