-- Current customers as snapshot-read events at 1746057600000.
WITH l AS (
  SELECT * FROM customer_changes
  QUALIFY row_number() OVER (PARTITION BY coalesce(after_customer_id, before_customer_id)
                             ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1
)
SELECT after_customer_id AS customer_id, 'r' AS op,
       NULL::BIGINT AS before_customer_id, NULL::VARCHAR AS before_customer_name, NULL::VARCHAR AS before_city,
       NULL::VARCHAR AS before_state, NULL::VARCHAR AS before_country, NULL::DATE AS before_registration_date,
       after_customer_id, after_customer_name, after_city, after_state, after_country, after_registration_date,
       1746057600000 AS event_ts_ms
FROM l WHERE op <> 'd' AND after_customer_id IS NOT NULL
