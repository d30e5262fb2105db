-- The full shipments snapshot (the second of two writes to the same target).
SELECT after_shipping_id AS shipping_id, after_order_id AS order_id, after_shipping_method AS shipping_method, event_ts_ms
FROM shipping_changes WHERE after_shipping_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY after_shipping_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1
