-- Validity intervals of customers' segments; a delete ends an interval.
WITH h AS (
  SELECT coalesce(after_customer_id, before_customer_id) AS customer_id, op, event_ts_ms, source_lsn, kafka_ts, NULL AS segment FROM customer_changes
  UNION ALL SELECT coalesce(after_customer_id, before_customer_id), op, event_ts_ms, source_lsn, kafka_ts, after_segment FROM customer_changes_v2),
e AS (SELECT * FROM h WHERE customer_id IS NOT NULL AND event_ts_ms IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_lsn ORDER BY kafka_ts) = 1),
n AS (SELECT *, lag(op) OVER w AS last_op, lag(segment) OVER w AS last_segment FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_ts_ms, source_lsn)),
g AS (SELECT *, sum(CASE WHEN op = 'd' OR last_op IS NULL OR last_op = 'd' OR segment IS DISTINCT FROM last_segment THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY event_ts_ms, source_lsn) AS run FROM n),
i AS (SELECT customer_id, run, min(op = 'd') AS gone, arg_min(source_lsn, (event_ts_ms, source_lsn)) AS lsn, any_value(segment) AS segment, min(event_ts_ms) AS start FROM g GROUP BY customer_id, run),
t AS (SELECT *, lead(start) OVER (PARTITION BY customer_id ORDER BY run) AS stop FROM i)
SELECT lsn, customer_id, segment, make_timestamp(start * 1000) AS valid_from, make_timestamp(stop * 1000) AS valid_to, stop IS NULL AS is_current FROM t WHERE NOT gone
