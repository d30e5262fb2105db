-- Validity intervals of order lines' prices, with the order's state when each began.
WITH e AS (
  SELECT coalesce(after_item_id, before_item_id) AS item_id, after_order_id AS order_id, after_price AS price, op, event_ts_ms AS t, source_lsn AS lsn
  FROM item_changes WHERE coalesce(after_item_id, before_item_id) IS NOT NULL AND event_ts_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_lsn ORDER BY kafka_ts) = 1),
n AS (SELECT *, lag(op) OVER w AS last_op, lag(price) OVER w AS last_price FROM e WINDOW w AS (PARTITION BY item_id ORDER BY t, lsn)),
b AS (SELECT *, lead(t) OVER (PARTITION BY item_id ORDER BY t, lsn) AS stop FROM n WHERE op = 'd' OR last_op IS NULL OR last_op = 'd' OR price IS DISTINCT FROM last_price),
i AS (SELECT *, lag(price) OVER (PARTITION BY item_id ORDER BY t, lsn) AS previous_price FROM b WHERE op <> 'd'),
o AS (
  SELECT coalesce(after_order_id, before_order_id) AS order_id, op, after_status, after_total_amount, event_ts_ms AS t, source_lsn AS lsn
  FROM order_changes WHERE coalesce(after_order_id, before_order_id) IS NOT NULL AND event_ts_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_lsn ORDER BY kafka_ts) = 1),
s AS (SELECT i.lsn, o.* EXCLUDE (lsn) FROM i JOIN o ON o.order_id = i.order_id AND o.t <= i.t QUALIFY row_number() OVER (PARTITION BY i.lsn ORDER BY o.t DESC, o.lsn DESC) = 1)
SELECT i.lsn, i.item_id, i.order_id, i.price, i.previous_price, make_timestamp(i.t * 1000) AS valid_from, make_timestamp(i.stop * 1000) AS valid_to,
       CASE WHEN s.op <> 'd' THEN s.after_status END AS order_status, CASE WHEN s.op <> 'd' THEN s.after_total_amount END AS order_total
FROM i LEFT JOIN s USING (lsn)
