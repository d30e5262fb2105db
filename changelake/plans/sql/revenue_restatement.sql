-- Revenue per order date at its first nightly report and now.
WITH e AS (SELECT coalesce(after_order_id, before_order_id) AS k, after_order_date AS d, coalesce(after_total_amount, 0) AS amount, * FROM order_changes WHERE coalesce(after_order_id, before_order_id) IS NOT NULL),
days AS (SELECT DISTINCT d, greatest(d + INTERVAL 25 HOUR, TIMESTAMP '2025-02-04 01:00:00') AS report FROM e WHERE d IS NOT NULL),
then_s AS (
  SELECT days.d, e.k, e.amount, e.op, e.d AS own FROM days JOIN e ON e.kafka_ts::TIMESTAMP < days.report
  QUALIFY row_number() OVER (PARTITION BY days.d, e.k ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
a AS (SELECT d, k, amount FROM then_s WHERE op <> 'd' AND own = d),
now_s AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
b AS (SELECT d, k, amount FROM now_s WHERE op <> 'd' AND d IS NOT NULL)
SELECT coalesce(a.d, b.d) AS order_date,
       coalesce(sum(a.amount), 0)::DECIMAL(22,2) AS reported,
       coalesce(sum(b.amount) FILTER (a.k IS NULL), 0)::DECIMAL(22,2) AS added,
       coalesce(-sum(a.amount) FILTER (b.k IS NULL), 0)::DECIMAL(22,2) AS removed,
       coalesce(sum(b.amount - a.amount), 0)::DECIMAL(22,2) AS changed,
       coalesce(sum(b.amount), 0)::DECIMAL(22,2) AS revenue_now
FROM a FULL JOIN b ON a.d = b.d AND a.k = b.k GROUP BY 1
