-- Facts of orders, lines, payments and shipments with the customer version of the order's placing.
WITH v AS (SELECT after_customer_id AS customer_id, event_ts_ms AS t, source_lsn AS lsn FROM customer_changes WHERE after_customer_id IS NOT NULL AND event_ts_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_lsn ORDER BY kafka_ts) = 1),
f AS (SELECT customer_id, arg_min(lsn, (t, lsn)) AS lsn FROM v GROUP BY customer_id),
c AS (SELECT after_order_id AS order_id, after_customer_id AS customer_id, after_order_date AS order_date, after_total_amount AS amount FROM order_changes WHERE after_order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
pl AS (SELECT after_order_id AS order_id, min(event_ts_ms) AS placed FROM order_changes GROUP BY 1),
a AS (SELECT c.order_id, v.lsn FROM c JOIN pl USING (order_id) JOIN v ON v.customer_id = c.customer_id AND v.t <= pl.placed QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY v.t DESC, v.lsn DESC) = 1),
o AS (SELECT c.*, coalesce(a.lsn, f.lsn) AS customer_version FROM c LEFT JOIN a USING (order_id) LEFT JOIN f ON f.customer_id = c.customer_id),
r AS (
  SELECT * FROM (SELECT 'items' AS fact, after_item_id AS fact_id, after_order_id AS order_id, after_price AS amount FROM item_changes WHERE after_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after_item_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1)
  UNION ALL SELECT * FROM (SELECT 'payments', after_payment_id, after_order_id, after_payment_amount FROM payment_changes WHERE after_payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after_payment_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1)
  UNION ALL SELECT * FROM (SELECT 'shippings', after_shipping_id, after_order_id, NULL FROM shipping_changes WHERE after_shipping_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after_shipping_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1))
SELECT 'orders' AS fact, order_id AS fact_id, order_id, order_date, customer_version, amount FROM o
UNION ALL SELECT r.fact, r.fact_id, r.order_id, o.order_date, o.customer_version, r.amount FROM r LEFT JOIN o ON o.order_id = r.order_id
