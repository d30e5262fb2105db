-- Orders as they stood at 2025-03-15 12:00 UTC, deletes applied.
WITH l AS (
  SELECT * FROM order_changes WHERE event_ts_ms < 1742040000000
  QUALIFY row_number() OVER (PARTITION BY coalesce(after_order_id, before_order_id)
                             ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1
)
SELECT after_order_id AS order_id, after_customer_id AS customer_id, after_order_date AS order_date,
       after_total_amount AS total_amount, after_status AS status, event_ts_ms AS as_of_ms
FROM l WHERE op <> 'd' AND after_order_id IS NOT NULL
