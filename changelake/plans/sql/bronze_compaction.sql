-- Order line change rows, repeats kept.
SELECT op, event_ts_ms, kafka_ts::TIMESTAMP AS kafka_ts, source_lsn AS lsn, after_item_id AS item_id, after_price AS price
FROM item_changes
