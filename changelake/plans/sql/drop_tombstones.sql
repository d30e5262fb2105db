-- Every topic record that has a value.
SELECT key, value, topic, "partition", "offset", "timestamp"::TIMESTAMP AS "timestamp", "timestampType"
FROM topic_records WHERE value IS NOT NULL
