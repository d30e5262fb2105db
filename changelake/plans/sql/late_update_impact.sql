-- Orders whose wide rows differ with and without late changes of lines, payments and shipments.
WITH earlier AS (
WITH o AS (SELECT after_order_id AS order_id, after_customer_id AS customer_id, after_order_date AS order_date, after_total_amount AS total_amount, event_ts_ms FROM order_changes WHERE after_order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
i AS (SELECT after_order_id AS order_id, after_item_name AS item_name, after_category AS category, after_price AS price FROM item_changes WHERE after_item_id IS NOT NULL AND NOT coalesce(epoch_us(kafka_ts) - event_ts_ms * 1000 > 3600000000, false) QUALIFY row_number() OVER (PARTITION BY after_item_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
c AS (SELECT after_customer_id AS customer_id, after_customer_name AS customer_name, after_city AS city, after_state AS state, after_country AS country, after_registration_date AS registration_date FROM customer_changes WHERE after_customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_customer_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
p AS (SELECT after_order_id AS order_id, after_payment_amount AS payment_amount, after_payment_method AS payment_method FROM payment_changes WHERE after_payment_id IS NOT NULL AND NOT coalesce(epoch_us(kafka_ts) - event_ts_ms * 1000 > 3600000000, false) QUALIFY row_number() OVER (PARTITION BY after_payment_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
s AS (SELECT after_order_id AS order_id, after_shipping_method AS shipping_method FROM shipping_changes WHERE after_shipping_id IS NOT NULL AND NOT coalesce(epoch_us(kafka_ts) - event_ts_ms * 1000 > 3600000000, false) QUALIFY row_number() OVER (PARTITION BY after_shipping_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1)
SELECT o.order_id, o.order_date, o.total_amount, i.item_name, i.category, i.price, c.customer_name, c.city, c.state, c.country, c.registration_date, p.payment_amount, p.payment_method, s.shipping_method, o.event_ts_ms FROM o JOIN i USING (order_id) LEFT JOIN c USING (customer_id) LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN s ON s.order_id = o.order_id),
later AS (
WITH o AS (SELECT after_order_id AS order_id, after_customer_id AS customer_id, after_order_date AS order_date, after_total_amount AS total_amount, event_ts_ms FROM order_changes WHERE after_order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
i AS (SELECT after_order_id AS order_id, after_item_name AS item_name, after_category AS category, after_price AS price FROM item_changes WHERE after_item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_item_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
c AS (SELECT after_customer_id AS customer_id, after_customer_name AS customer_name, after_city AS city, after_state AS state, after_country AS country, after_registration_date AS registration_date FROM customer_changes WHERE after_customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_customer_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
p AS (SELECT after_order_id AS order_id, after_payment_amount AS payment_amount, after_payment_method AS payment_method FROM payment_changes WHERE after_payment_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_payment_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
s AS (SELECT after_order_id AS order_id, after_shipping_method AS shipping_method FROM shipping_changes WHERE after_shipping_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_shipping_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1)
SELECT o.order_id, o.order_date, o.total_amount, i.item_name, i.category, i.price, c.customer_name, c.city, c.state, c.country, c.registration_date, p.payment_amount, p.payment_method, s.shipping_method, o.event_ts_ms FROM o JOIN i USING (order_id) LEFT JOIN c USING (customer_id) LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN s ON s.order_id = o.order_id),
b AS (SELECT order_id, count(*) AS n FROM earlier GROUP BY order_id),
a AS (SELECT order_id, count(*) AS n FROM later GROUP BY order_id),
gone AS (SELECT order_id, count(*) AS n FROM (SELECT * FROM earlier EXCEPT ALL SELECT * FROM later) GROUP BY order_id),
come AS (SELECT order_id, count(*) AS n FROM (SELECT * FROM later EXCEPT ALL SELECT * FROM earlier) GROUP BY order_id)
SELECT order_id, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after, coalesce(gone.n, 0) AS removed, coalesce(come.n, 0) AS added
FROM (SELECT order_id FROM gone UNION SELECT order_id FROM come) LEFT JOIN b USING (order_id) LEFT JOIN a USING (order_id) LEFT JOIN gone USING (order_id) LEFT JOIN come USING (order_id)
