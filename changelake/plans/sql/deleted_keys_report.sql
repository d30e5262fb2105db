-- Keys of the five tables whose newest event is a delete.
SELECT * FROM (WITH e AS (SELECT coalesce(after_customer_id, before_customer_id) AS k, op, event_ts_ms, source_lsn AS lsn, kafka_ts FROM customer_changes),
fd AS (SELECT k, min((coalesce(event_ts_ms, -9223372036854775807), lsn)) AS first_d FROM e WHERE op = 'd' GROUP BY k),
ri AS (SELECT e.k, count(DISTINCT e.lsn) AS reinserts FROM e JOIN fd ON fd.k = e.k
       WHERE e.op = 'c' AND (coalesce(e.event_ts_ms, -9223372036854775807), e.lsn) > fd.first_d GROUP BY e.k),
lt AS (SELECT k, op = 'd' AS deleted_now FROM e
       QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, lsn DESC, kafka_ts) = 1)
  SELECT 'customers' AS "table", lt.k AS key, make_timestamp(x.event_ts_ms * 1000) AS deleted_at, coalesce(ri.reinserts, 0) > 0 AS reinserted_before
  FROM lt JOIN (SELECT k, event_ts_ms FROM e QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, lsn DESC, kafka_ts) = 1) x ON x.k = lt.k
  LEFT JOIN ri ON ri.k = lt.k WHERE lt.deleted_now)
UNION ALL
SELECT * FROM (WITH e AS (SELECT coalesce(after_order_id, before_order_id) AS k, op, event_ts_ms, source_lsn AS lsn, kafka_ts FROM order_changes),
fd AS (SELECT k, min((coalesce(event_ts_ms, -9223372036854775807), lsn)) AS first_d FROM e WHERE op = 'd' GROUP BY k),
ri AS (SELECT e.k, count(DISTINCT e.lsn) AS reinserts FROM e JOIN fd ON fd.k = e.k
       WHERE e.op = 'c' AND (coalesce(e.event_ts_ms, -9223372036854775807), e.lsn) > fd.first_d GROUP BY e.k),
lt AS (SELECT k, op = 'd' AS deleted_now FROM e
       QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, lsn DESC, kafka_ts) = 1)
  SELECT 'orders' AS "table", lt.k AS key, make_timestamp(x.event_ts_ms * 1000) AS deleted_at, coalesce(ri.reinserts, 0) > 0 AS reinserted_before
  FROM lt JOIN (SELECT k, event_ts_ms FROM e QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, lsn DESC, kafka_ts) = 1) x ON x.k = lt.k
  LEFT JOIN ri ON ri.k = lt.k WHERE lt.deleted_now)
UNION ALL
SELECT * FROM (WITH e AS (SELECT coalesce(after_item_id, before_item_id) AS k, op, event_ts_ms, source_lsn AS lsn, kafka_ts FROM item_changes),
fd AS (SELECT k, min((coalesce(event_ts_ms, -9223372036854775807), lsn)) AS first_d FROM e WHERE op = 'd' GROUP BY k),
ri AS (SELECT e.k, count(DISTINCT e.lsn) AS reinserts FROM e JOIN fd ON fd.k = e.k
       WHERE e.op = 'c' AND (coalesce(e.event_ts_ms, -9223372036854775807), e.lsn) > fd.first_d GROUP BY e.k),
lt AS (SELECT k, op = 'd' AS deleted_now FROM e
       QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, lsn DESC, kafka_ts) = 1)
  SELECT 'items' AS "table", lt.k AS key, make_timestamp(x.event_ts_ms * 1000) AS deleted_at, coalesce(ri.reinserts, 0) > 0 AS reinserted_before
  FROM lt JOIN (SELECT k, event_ts_ms FROM e QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, lsn DESC, kafka_ts) = 1) x ON x.k = lt.k
  LEFT JOIN ri ON ri.k = lt.k WHERE lt.deleted_now)
UNION ALL
SELECT * FROM (WITH e AS (SELECT coalesce(after_payment_id, before_payment_id) AS k, op, event_ts_ms, source_lsn AS lsn, kafka_ts FROM payment_changes),
fd AS (SELECT k, min((coalesce(event_ts_ms, -9223372036854775807), lsn)) AS first_d FROM e WHERE op = 'd' GROUP BY k),
ri AS (SELECT e.k, count(DISTINCT e.lsn) AS reinserts FROM e JOIN fd ON fd.k = e.k
       WHERE e.op = 'c' AND (coalesce(e.event_ts_ms, -9223372036854775807), e.lsn) > fd.first_d GROUP BY e.k),
lt AS (SELECT k, op = 'd' AS deleted_now FROM e
       QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, lsn DESC, kafka_ts) = 1)
  SELECT 'payments' AS "table", lt.k AS key, make_timestamp(x.event_ts_ms * 1000) AS deleted_at, coalesce(ri.reinserts, 0) > 0 AS reinserted_before
  FROM lt JOIN (SELECT k, event_ts_ms FROM e QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, lsn DESC, kafka_ts) = 1) x ON x.k = lt.k
  LEFT JOIN ri ON ri.k = lt.k WHERE lt.deleted_now)
UNION ALL
SELECT * FROM (WITH e AS (SELECT coalesce(after_shipping_id, before_shipping_id) AS k, op, event_ts_ms, source_lsn AS lsn, kafka_ts FROM shipping_changes),
fd AS (SELECT k, min((coalesce(event_ts_ms, -9223372036854775807), lsn)) AS first_d FROM e WHERE op = 'd' GROUP BY k),
ri AS (SELECT e.k, count(DISTINCT e.lsn) AS reinserts FROM e JOIN fd ON fd.k = e.k
       WHERE e.op = 'c' AND (coalesce(e.event_ts_ms, -9223372036854775807), e.lsn) > fd.first_d GROUP BY e.k),
lt AS (SELECT k, op = 'd' AS deleted_now FROM e
       QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, lsn DESC, kafka_ts) = 1)
  SELECT 'shippings' AS "table", lt.k AS key, make_timestamp(x.event_ts_ms * 1000) AS deleted_at, coalesce(ri.reinserts, 0) > 0 AS reinserted_before
  FROM lt JOIN (SELECT k, event_ts_ms FROM e QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, lsn DESC, kafka_ts) = 1) x ON x.k = lt.k
  LEFT JOIN ri ON ri.k = lt.k WHERE lt.deleted_now)
