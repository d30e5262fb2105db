-- Shipment events that carry an after image.
SELECT op, event_ts_ms, source_lsn AS lsn, after_shipping_id AS shipping_id, after_shipping_method AS shipping_method
FROM shipping_changes WHERE after_shipping_id IS NOT NULL
