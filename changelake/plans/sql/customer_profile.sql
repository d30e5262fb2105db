-- One row per current customer with totals and most frequent choices.
WITH h AS (
  SELECT coalesce(after_customer_id, before_customer_id) AS customer_id, op, event_ts_ms, source_lsn, kafka_ts FROM customer_changes
  UNION ALL SELECT coalesce(after_customer_id, before_customer_id), op, event_ts_ms, source_lsn, kafka_ts FROM customer_changes_v2),
c AS (SELECT * FROM (SELECT * FROM h WHERE customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1) WHERE op <> 'd'),
o AS (SELECT * FROM (SELECT after_order_id AS order_id, after_customer_id AS customer_id, after_order_date AS d, after_total_amount AS amount, op FROM order_changes
  QUALIFY row_number() OVER (PARTITION BY coalesce(after_order_id, before_order_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1) WHERE op <> 'd' AND order_id IS NOT NULL),
i AS (SELECT * FROM (SELECT after_item_id AS k, after_order_id AS order_id, after_category AS v, op FROM item_changes
  QUALIFY row_number() OVER (PARTITION BY coalesce(after_item_id, before_item_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1) WHERE op <> 'd' AND k IS NOT NULL),
p AS (SELECT * FROM (SELECT after_payment_id AS k, after_order_id AS order_id, after_payment_method AS v, after_payment_amount AS amount, op FROM payment_changes
  QUALIFY row_number() OVER (PARTITION BY coalesce(after_payment_id, before_payment_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1) WHERE op <> 'd' AND k IS NOT NULL),
s AS (SELECT * FROM (SELECT after_shipping_id AS k, after_order_id AS order_id, after_shipping_method AS v, op FROM shipping_changes
  QUALIFY row_number() OVER (PARTITION BY coalesce(after_shipping_id, before_shipping_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1) WHERE op <> 'd' AND k IS NOT NULL),
v AS (SELECT kind, customer_id, lower(regexp_replace(v, '^\s+|\s+$', '', 'g')) AS v, count(*) AS n FROM (
  SELECT 'i' AS kind, order_id, v FROM i UNION ALL SELECT 'p', order_id, v FROM p UNION ALL SELECT 's', order_id, v FROM s) JOIN o USING (order_id) WHERE v IS NOT NULL GROUP BY ALL),
t AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY kind, customer_id ORDER BY n DESC, v) = 1),
ot AS (SELECT customer_id, count(*) AS orders, sum(amount) AS revenue, min(d) AS first_order, max(d) AS last_order FROM o GROUP BY 1),
it AS (SELECT customer_id, count(*) AS items FROM i JOIN o USING (order_id) GROUP BY 1),
pt AS (SELECT customer_id, sum(p.amount) AS paid FROM p JOIN o USING (order_id) GROUP BY 1)
SELECT c.customer_id, coalesce(orders, 0) AS orders, coalesce(items, 0) AS items, coalesce(revenue, 0)::DECIMAL(22,2) AS revenue, coalesce(paid, 0)::DECIMAL(22,2) AS paid,
       first_order, last_order, ti.v AS top_category, tp.v AS top_payment_method, ts.v AS top_shipping_method
FROM c LEFT JOIN ot USING (customer_id) LEFT JOIN it USING (customer_id) LEFT JOIN pt USING (customer_id)
LEFT JOIN t ti ON ti.kind = 'i' AND ti.customer_id = c.customer_id LEFT JOIN t tp ON tp.kind = 'p' AND tp.customer_id = c.customer_id LEFT JOIN t ts ON ts.kind = 's' AND ts.customer_id = c.customer_id
