-- Payment change rows tagged with their table name.
SELECT op, event_ts_ms, kafka_ts::TIMESTAMP AS kafka_ts, source_lsn AS lsn, 'payments' AS "table" FROM payment_changes
