-- Snapshot checks per table: one row per key, no null keys, same keys as history.
WITH t AS (
  SELECT 'customers' AS "table", after_customer_id AS k, event_ts_ms, source_lsn, kafka_ts FROM customer_changes
  UNION ALL SELECT 'orders', after_order_id, event_ts_ms, source_lsn, kafka_ts FROM order_changes
  UNION ALL SELECT 'items', after_item_id, event_ts_ms, source_lsn, kafka_ts FROM item_changes
  UNION ALL SELECT 'payments', after_payment_id, event_ts_ms, source_lsn, kafka_ts FROM payment_changes
  UNION ALL SELECT 'shippings', after_shipping_id, event_ts_ms, source_lsn, kafka_ts FROM shipping_changes
),
snap AS (
  SELECT * FROM t WHERE k IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "table", k ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1
),
s AS (
  SELECT "table", count(*) AS "rows", count(DISTINCT k) AS distinct_keys, count(*) FILTER (WHERE k IS NULL) AS null_keys,
         count(*) FILTER (WHERE event_ts_ms IS NULL) AS null_updated_at
  FROM snap GROUP BY "table"
),
h AS (SELECT "table", count(DISTINCT k) AS history_keys FROM t GROUP BY "table")
SELECT s."table", "rows", distinct_keys, null_keys, history_keys, null_updated_at,
       ("rows" = distinct_keys AND distinct_keys = history_keys AND null_keys = 0) AS passed
FROM s JOIN h ON h."table" = s."table"
