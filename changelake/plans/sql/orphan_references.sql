-- Current lines, payments and shipments without a current order; current orders without a current customer.
WITH o AS (SELECT after_order_id AS order_id, after_customer_id AS customer_id FROM order_changes WHERE after_order_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
c AS (SELECT after_customer_id AS customer_id FROM customer_changes WHERE after_customer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY after_customer_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
i AS (SELECT after_item_id AS id, after_order_id AS order_id FROM item_changes WHERE after_item_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY after_item_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
p AS (SELECT after_payment_id AS id, after_order_id AS order_id FROM payment_changes WHERE after_payment_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY after_payment_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
s AS (SELECT after_shipping_id AS id, after_order_id AS order_id FROM shipping_changes WHERE after_shipping_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY after_shipping_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1)
SELECT 'items' AS child_table, id AS child_id, order_id AS parent_id FROM i WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM o)
UNION ALL SELECT 'payments', id, order_id FROM p WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM o)
UNION ALL SELECT 'shippings', id, order_id FROM s WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM o)
UNION ALL SELECT 'orders', order_id, customer_id FROM o WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM c)
