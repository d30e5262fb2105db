-- Net change per payment with events between 2025-04-01 and 2025-04-15 UTC.
WITH e AS (SELECT coalesce(after_payment_id, before_payment_id) AS k, * FROM payment_changes),
touched AS (SELECT k AS payment_id, count(DISTINCT source_lsn) AS changes FROM e
            WHERE event_ts_ms >= 1743465600000 AND event_ts_ms < 1744675200000 GROUP BY k),
sa AS (SELECT * FROM e WHERE event_ts_ms < 1743465600000
       QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
sb AS (SELECT * FROM e WHERE event_ts_ms < 1744675200000
       QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
a AS (SELECT * FROM sa WHERE op <> 'd' AND after_payment_id IS NOT NULL),
b AS (SELECT * FROM sb WHERE op <> 'd' AND after_payment_id IS NOT NULL)
SELECT t.payment_id,
       CASE WHEN a.k IS NULL AND b.k IS NOT NULL THEN 'insert'
            WHEN a.k IS NOT NULL AND b.k IS NULL THEN 'delete'
            WHEN a.k IS NOT NULL AND b.k IS NOT NULL AND (
                 a.after_payment_id IS DISTINCT FROM b.after_payment_id OR a.after_order_id IS DISTINCT FROM b.after_order_id
              OR a.after_payment_amount IS DISTINCT FROM b.after_payment_amount OR a.after_payment_method IS DISTINCT FROM b.after_payment_method)
            THEN 'update' ELSE 'none' END AS net_op,
       t.changes, b.after_payment_amount AS final_amount, b.after_payment_method AS final_method
FROM touched t LEFT JOIN a ON a.k = t.payment_id LEFT JOIN b ON b.k = t.payment_id
