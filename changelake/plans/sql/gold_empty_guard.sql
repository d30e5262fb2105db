-- Whether an incremental gold run has anything to append.
WITH m AS (SELECT max(updated_at)::TIMESTAMP AS mark FROM wide_orders),
o AS (SELECT after_order_id AS order_id, after_customer_id AS customer_id, after_order_date AS order_date, after_total_amount AS total_amount, after_status AS status, event_ts_ms FROM order_changes WHERE after_order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1)
SELECT (SELECT mark FROM m) IS NULL OR count(*) > 0 AS has_new FROM o WHERE make_timestamp(event_ts_ms * 1000) > (SELECT mark FROM m)
