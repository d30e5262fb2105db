-- Each order with its customer's city at creation and now.
WITH cr AS (
  SELECT after_order_id AS order_id, after_customer_id AS customer_id, event_ts_ms AS created_ms, source_lsn
  FROM order_changes WHERE op IN ('r', 'c') AND event_ts_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms, source_lsn, kafka_ts) = 1
),
ce AS (
  SELECT coalesce(after_customer_id, before_customer_id) AS customer_id, op, after_city AS city, event_ts_ms, source_lsn, kafka_ts
  FROM customer_changes
),
then_v AS (
  SELECT cr.order_id, ce.op, ce.city FROM cr JOIN ce ON ce.customer_id = cr.customer_id AND ce.event_ts_ms <= cr.created_ms
  QUALIFY row_number() OVER (PARTITION BY cr.order_id ORDER BY ce.event_ts_ms DESC, ce.source_lsn DESC, ce.kafka_ts) = 1
),
now_v AS (
  SELECT customer_id, op, city FROM ce
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1
)
SELECT cr.order_id, cr.customer_id, cr.created_ms,
       CASE WHEN t.op <> 'd' THEN t.city END AS city_then,
       CASE WHEN n.op <> 'd' THEN n.city END AS city_now
FROM cr LEFT JOIN then_v t ON t.order_id = cr.order_id LEFT JOIN now_v n ON n.customer_id = cr.customer_id
