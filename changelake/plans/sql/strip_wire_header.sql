-- Magic byte, unsigned schema id and body of every value of at least 5 bytes.
SELECT topic, "partition", "offset",
       ('0x' || substr(hex(value), 1, 2))::INTEGER AS magic,
       ('0x' || substr(hex(value), 3, 8))::BIGINT AS schema_id,
       unhex(substr(hex(value), 11)) AS body
FROM topic_records WHERE value IS NOT NULL AND octet_length(value) >= 5
