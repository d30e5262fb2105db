-- Per record: header schema id, its version in the topic's value subject,
-- and the subject's latest id.
WITH r AS (
  SELECT topic, "partition", "offset", topic || '-value' AS subject,
         CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00' THEN
           CASE WHEN ('0x' || substr(hex(value), 3, 8))::BIGINT >= 2147483648
                THEN ('0x' || substr(hex(value), 3, 8))::BIGINT - 4294967296
                ELSE ('0x' || substr(hex(value), 3, 8))::BIGINT END
         END::INTEGER AS header_id
  FROM topic_records WHERE value IS NOT NULL
),
latest AS (SELECT subject, arg_max(id, version) AS latest_id FROM schema_versions GROUP BY subject)
SELECT r.topic, r."partition", r."offset", r.header_id, v.version AS header_version, l.latest_id,
       coalesce(r.header_id = l.latest_id, false) AS agrees
FROM r LEFT JOIN schema_versions v ON v.subject = r.subject AND v.id = r.header_id
LEFT JOIN latest l ON l.subject = r.subject
