-- Current orders left-joined to their current payments.
WITH o AS (SELECT after_order_id AS order_id, after_customer_id AS customer_id, after_order_date AS order_date, after_total_amount AS total_amount, after_status AS status, event_ts_ms FROM order_changes WHERE after_order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
p AS (SELECT after_payment_id AS payment_id, after_order_id AS order_id, after_payment_amount AS payment_amount, after_payment_method AS payment_method, event_ts_ms FROM payment_changes WHERE after_payment_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_payment_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1)
SELECT o.order_id, p.payment_id, p.payment_amount, p.payment_method FROM o LEFT JOIN p ON p.order_id = o.order_id
