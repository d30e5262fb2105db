-- Each current order's total against its current payments and line prices.
WITH lo AS (SELECT * FROM order_changes
            QUALIFY row_number() OVER (PARTITION BY coalesce(after_order_id, before_order_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
li AS (SELECT * FROM item_changes
       QUALIFY row_number() OVER (PARTITION BY coalesce(after_item_id, before_item_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
lp AS (SELECT * FROM payment_changes
       QUALIFY row_number() OVER (PARTITION BY coalesce(after_payment_id, before_payment_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
o AS (SELECT after_order_id AS order_id, after_total_amount AS total_amount FROM lo WHERE op <> 'd' AND after_order_id IS NOT NULL),
p AS (SELECT after_order_id AS order_id, sum(after_payment_amount) AS paid, count(*) AS payments FROM lp WHERE op <> 'd' AND after_payment_id IS NOT NULL GROUP BY 1),
i AS (SELECT after_order_id AS order_id, sum(after_price) AS lines FROM li WHERE op <> 'd' AND after_item_id IS NOT NULL GROUP BY 1),
j AS (SELECT o.order_id, o.total_amount, coalesce(p.paid, 0)::DECIMAL(22,2) AS paid, coalesce(i.lines, 0)::DECIMAL(22,2) AS lines,
             coalesce(p.payments, 0) AS payments
      FROM o LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN i ON i.order_id = o.order_id)
SELECT *, CASE WHEN total_amount IS NULL THEN 'mismatch' WHEN total_amount = paid AND total_amount = lines THEN 'ok'
               WHEN payments = 0 THEN 'unpaid' ELSE 'mismatch' END AS status FROM j
