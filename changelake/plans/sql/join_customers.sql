-- Current orders left-joined to their current customer.
WITH o AS (SELECT after_order_id AS order_id, after_customer_id AS customer_id, after_order_date AS order_date, after_total_amount AS total_amount, after_status AS status, event_ts_ms FROM order_changes WHERE after_order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
c AS (SELECT after_customer_id AS customer_id, after_customer_name AS customer_name, after_city AS city, after_state AS state, after_country AS country, after_registration_date AS registration_date, event_ts_ms FROM customer_changes WHERE after_customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_customer_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1)
SELECT o.order_id, o.customer_id, c.customer_name, c.city, c.state, c.country, c.registration_date FROM o LEFT JOIN c ON c.customer_id = o.customer_id
