-- Per topic partition: records, offset span, gaps, tombstones, time span.
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       min("timestamp")::TIMESTAMP AS first_ts, max("timestamp")::TIMESTAMP AS last_ts
FROM topic_records GROUP BY topic, "partition"
