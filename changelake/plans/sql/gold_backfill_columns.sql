-- The warehouse's rows with the order's status at their load and the customer's current segment.
WITH h AS (
  SELECT after_customer_id AS customer_id, event_ts_ms, source_lsn, kafka_ts, NULL AS segment FROM customer_changes
  UNION ALL SELECT after_customer_id, event_ts_ms, source_lsn, kafka_ts, after_segment FROM customer_changes_v2),
c AS (SELECT * FROM h WHERE customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
e AS (SELECT after_order_id AS order_id, after_status AS status, after_customer_id AS customer_id, make_timestamp(event_ts_ms * 1000) AS t, source_lsn, kafka_ts FROM order_changes WHERE after_order_id IS NOT NULL AND event_ts_ms IS NOT NULL),
l AS (SELECT DISTINCT order_id, updated_at::TIMESTAMP AS updated_at FROM wide_orders),
n AS (SELECT l.updated_at, e.* FROM l JOIN e ON e.order_id = l.order_id AND e.t <= l.updated_at QUALIFY row_number() OVER (PARTITION BY l.order_id, l.updated_at ORDER BY t DESC, source_lsn DESC, kafka_ts) = 1),
f AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY t, source_lsn, kafka_ts) = 1)
SELECT w.*, CASE WHEN n.order_id IS NULL THEN f.status ELSE n.status END AS order_status, c.segment AS customer_segment
FROM wide_orders w LEFT JOIN n ON n.order_id = w.order_id AND n.updated_at = w.updated_at::TIMESTAMP LEFT JOIN f ON f.order_id = w.order_id
LEFT JOIN c ON c.customer_id = CASE WHEN n.order_id IS NULL THEN f.customer_id ELSE n.customer_id END
