-- Each payment event once, from its earliest delivery.
SELECT source_lsn AS lsn, op, event_ts_ms, kafka_ts::TIMESTAMP AS kafka_ts, coalesce(after_payment_id, before_payment_id) AS payment_id
FROM payment_changes
QUALIFY row_number() OVER (PARTITION BY source_lsn ORDER BY kafka_ts) = 1
