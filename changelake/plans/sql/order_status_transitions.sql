-- Status changes between consecutive versions of each order.
WITH e AS (
  SELECT after_order_id AS order_id, event_ts_ms, source_lsn AS lsn,
         lower(regexp_replace(after_status, '^\s+|\s+$', '', 'g')) AS status
  FROM order_changes WHERE after_order_id IS NOT NULL AND event_ts_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_lsn ORDER BY kafka_ts) = 1
),
p AS (SELECT order_id, lag(status) OVER w AS from_status, status AS to_status, lag(lsn) OVER w AS prev_lsn
      FROM e WINDOW w AS (PARTITION BY order_id ORDER BY event_ts_ms, lsn))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM p WHERE prev_lsn IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
