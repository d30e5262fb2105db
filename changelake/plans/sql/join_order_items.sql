-- Current orders inner-joined to their current order lines.
WITH o AS (SELECT after_order_id AS order_id, after_customer_id AS customer_id, after_order_date AS order_date, after_total_amount AS total_amount, after_status AS status, event_ts_ms FROM order_changes WHERE after_order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
i AS (SELECT after_item_id AS item_id, after_order_id AS order_id, after_item_name AS item_name, after_category AS category, after_price AS price, event_ts_ms FROM item_changes WHERE after_item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_item_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1)
SELECT o.order_id, i.item_id, o.customer_id, o.total_amount, i.price FROM o JOIN i ON i.order_id = o.order_id
