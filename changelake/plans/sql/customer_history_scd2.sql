-- One row per customer version with its validity interval.
WITH e AS (
  SELECT coalesce(after_customer_id, before_customer_id) AS customer_id, op, event_ts_ms, source_lsn AS lsn,
         after_customer_name AS customer_name, after_city AS city
  FROM customer_changes WHERE event_ts_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_lsn ORDER BY kafka_ts) = 1
),
n AS (SELECT *, lead(event_ts_ms) OVER (PARTITION BY customer_id ORDER BY event_ts_ms, lsn) AS next_ms FROM e)
SELECT customer_id, lsn, make_timestamp(event_ts_ms * 1000) AS valid_from, make_timestamp(next_ms * 1000) AS valid_to,
       customer_name, city, next_ms IS NULL AS is_current
FROM n WHERE op <> 'd'
