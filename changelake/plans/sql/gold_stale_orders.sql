-- Warehouse orders whose current order, lines, payments, shipments or customer
-- changed after the order's latest load.
WITH o AS (SELECT after_order_id AS order_id, after_customer_id AS customer_id, after_order_date AS order_date, after_total_amount AS total_amount, after_status AS status, event_ts_ms FROM order_changes WHERE after_order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
i AS (SELECT after_item_id AS item_id, after_order_id AS order_id, after_item_name AS item_name, after_category AS category, after_price AS price, event_ts_ms FROM item_changes WHERE after_item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_item_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
c AS (SELECT after_customer_id AS customer_id, after_customer_name AS customer_name, after_city AS city, after_state AS state, after_country AS country, after_registration_date AS registration_date, event_ts_ms FROM customer_changes WHERE after_customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_customer_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
p AS (SELECT after_payment_id AS payment_id, after_order_id AS order_id, after_payment_amount AS payment_amount, after_payment_method AS payment_method, event_ts_ms FROM payment_changes WHERE after_payment_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_payment_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
s AS (SELECT after_shipping_id AS shipping_id, after_order_id AS order_id, after_shipping_method AS shipping_method, event_ts_ms FROM shipping_changes WHERE after_shipping_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_shipping_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
l AS (SELECT order_id, max(updated_at)::TIMESTAMP AS loaded_at FROM wide_orders GROUP BY order_id),
ch AS (SELECT order_id, event_ts_ms AS u, 0 AS src FROM o
UNION ALL SELECT order_id, max(event_ts_ms), 1 FROM i GROUP BY order_id
UNION ALL SELECT order_id, max(event_ts_ms), 2 FROM p GROUP BY order_id
UNION ALL SELECT order_id, max(event_ts_ms), 3 FROM s GROUP BY order_id
UNION ALL SELECT o.order_id, c.event_ts_ms, 4 FROM o JOIN c ON c.customer_id = o.customer_id),
best AS (SELECT order_id, u, src FROM ch WHERE u IS NOT NULL AND order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY u DESC, src) = 1)
SELECT l.order_id, l.loaded_at, make_timestamp(best.u * 1000) AS newest_change, ['orders', 'items', 'payments', 'shippings', 'customers'][best.src + 1] AS source
FROM l JOIN best ON best.order_id = l.order_id WHERE make_timestamp(best.u * 1000) > l.loaded_at
