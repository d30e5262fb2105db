-- Warehouse rows of orders whose newest source event is not a delete.
WITH d AS (SELECT coalesce(after_order_id, before_order_id) AS order_id, op FROM order_changes QUALIFY row_number() OVER (PARTITION BY coalesce(after_order_id, before_order_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1)
SELECT order_id, order_date, order_total_amount, item_name, item_category, item_price, customer_name, customer_city, customer_state, customer_country, customer_registration_date, payment_amount, payment_method, shipping_method, updated_at::TIMESTAMP AS updated_at
FROM wide_orders w WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.order_id = w.order_id AND d.op = 'd')
