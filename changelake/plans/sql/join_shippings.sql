-- Current orders left-joined to their current shipments.
WITH o AS (SELECT after_order_id AS order_id, after_customer_id AS customer_id, after_order_date AS order_date, after_total_amount AS total_amount, after_status AS status, event_ts_ms FROM order_changes WHERE after_order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
s AS (SELECT after_shipping_id AS shipping_id, after_order_id AS order_id, after_shipping_method AS shipping_method, event_ts_ms FROM shipping_changes WHERE after_shipping_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_shipping_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1)
SELECT o.order_id, s.shipping_id, s.shipping_method FROM o LEFT JOIN s ON s.order_id = o.order_id
