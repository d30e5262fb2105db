-- Newest after image of every order line.
SELECT after_item_id AS item_id, after_order_id AS order_id, after_item_name AS item_name,
       after_category AS category, after_price AS price, event_ts_ms,
       make_timestamp(event_ts_ms * 1000) AS updated_at
FROM item_changes WHERE after_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY after_item_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1
