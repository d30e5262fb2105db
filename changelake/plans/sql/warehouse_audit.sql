-- Orders whose newest loaded rows differ from those built from current rows, deletes applied.
WITH o AS (SELECT after_order_id AS order_id, after_customer_id AS customer_id, after_order_date AS order_date, after_total_amount AS total_amount, event_ts_ms FROM (SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY coalesce(after_order_id, before_order_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1) WHERE op <> 'd' AND after_order_id IS NOT NULL),
i AS (SELECT after_order_id AS order_id, after_item_name AS item_name, after_category AS category, after_price AS price FROM (SELECT * FROM item_changes QUALIFY row_number() OVER (PARTITION BY coalesce(after_item_id, before_item_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1) WHERE op <> 'd' AND after_item_id IS NOT NULL),
c AS (SELECT after_customer_id AS customer_id, after_customer_name AS customer_name, after_city AS city, after_state AS state, after_country AS country, after_registration_date AS registration_date FROM (SELECT * FROM customer_changes QUALIFY row_number() OVER (PARTITION BY coalesce(after_customer_id, before_customer_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1) WHERE op <> 'd' AND after_customer_id IS NOT NULL),
p AS (SELECT after_order_id AS order_id, after_payment_amount AS payment_amount, after_payment_method AS payment_method FROM (SELECT * FROM payment_changes QUALIFY row_number() OVER (PARTITION BY coalesce(after_payment_id, before_payment_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1) WHERE op <> 'd' AND after_payment_id IS NOT NULL),
s AS (SELECT after_order_id AS order_id, after_shipping_method AS shipping_method FROM (SELECT * FROM shipping_changes QUALIFY row_number() OVER (PARTITION BY coalesce(after_shipping_id, before_shipping_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1) WHERE op <> 'd' AND after_shipping_id IS NOT NULL),
source AS (SELECT DISTINCT o.order_id, o.order_date, o.total_amount, i.item_name, i.category, i.price, c.customer_name, c.city, c.state, c.country, c.registration_date, p.payment_amount, p.payment_method, s.shipping_method FROM o JOIN i USING (order_id) LEFT JOIN c USING (customer_id) LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN s ON s.order_id = o.order_id),
loaded AS (SELECT DISTINCT order_id, order_date, order_total_amount, item_name, item_category, item_price, customer_name, customer_city, customer_state, customer_country, customer_registration_date, payment_amount, payment_method, shipping_method FROM (SELECT *, rank() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST) AS r FROM wide_orders) WHERE r = 1),
missing AS (SELECT order_id, count(*) AS n FROM (SELECT * FROM source EXCEPT SELECT * FROM loaded) GROUP BY order_id),
surplus AS (SELECT order_id, count(*) AS n FROM (SELECT * FROM loaded EXCEPT SELECT * FROM source) GROUP BY order_id)
SELECT order_id,
       CASE WHEN order_id NOT IN (SELECT order_id FROM loaded) THEN 'missing' WHEN order_id NOT IN (SELECT order_id FROM source) THEN 'surplus' ELSE 'changed' END AS verdict,
       coalesce(m.n, 0) AS missing_rows, coalesce(u.n, 0) AS surplus_rows
FROM missing m FULL JOIN surplus u USING (order_id)
