-- Every descriptive value of the current rows with the spelling that most rows have.
WITH customers AS (SELECT * FROM customer_changes WHERE after_customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_customer_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
orders AS (SELECT * FROM order_changes WHERE after_order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
items AS (SELECT * FROM item_changes WHERE after_item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_item_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
payments AS (SELECT * FROM payment_changes WHERE after_payment_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_payment_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
shippings AS (SELECT * FROM shipping_changes WHERE after_shipping_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_shipping_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
v AS (
  SELECT 'customers' AS "table", 'city' AS "column", after_city AS value FROM customers
  UNION ALL SELECT 'customers' AS "table", 'state' AS "column", after_state AS value FROM customers
  UNION ALL SELECT 'customers' AS "table", 'country' AS "column", after_country AS value FROM customers
  UNION ALL SELECT 'orders' AS "table", 'status' AS "column", after_status AS value FROM orders
  UNION ALL SELECT 'items' AS "table", 'item_name' AS "column", after_item_name AS value FROM items
  UNION ALL SELECT 'items' AS "table", 'category' AS "column", after_category AS value FROM items
  UNION ALL SELECT 'payments' AS "table", 'payment_method' AS "column", after_payment_method AS value FROM payments
  UNION ALL SELECT 'shippings' AS "table", 'shipping_method' AS "column", after_shipping_method AS value FROM shippings),
n AS (SELECT "table", "column", value, regexp_replace(nfc_normalize(value), '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
t AS (SELECT "table", "column", trimmed, lower(trimmed) AS same, sum(n) AS n FROM n GROUP BY ALL),
b AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY "table", "column", same ORDER BY n DESC, trimmed) = 1)
SELECT n."table", n."column", n.value, b.trimmed AS clean_value, n.n AS rows FROM n JOIN b ON b."table" = n."table" AND b."column" = n."column" AND b.same = lower(n.trimmed)
