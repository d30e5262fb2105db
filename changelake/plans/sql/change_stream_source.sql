-- Every record of the payments topic, unchanged.
SELECT key, value, topic, "partition", "offset", "timestamp"::TIMESTAMP AS "timestamp", "timestampType"
FROM topic_records WHERE topic = 'shopdb.public.payments'
