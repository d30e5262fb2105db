-- The warehouse without the personal data of customers whose latest event is a delete.
WITH h AS (
  SELECT coalesce(after_customer_id, before_customer_id) AS customer_id, op, event_ts_ms, source_lsn, kafka_ts FROM customer_changes
  UNION ALL SELECT coalesce(after_customer_id, before_customer_id), op, event_ts_ms, source_lsn, kafka_ts FROM customer_changes_v2
),
gone AS (
  SELECT customer_id FROM (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1)
  WHERE op = 'd' AND customer_id IS NOT NULL
),
theirs AS (SELECT DISTINCT after_order_id AS order_id FROM order_changes WHERE after_customer_id IN (SELECT customer_id FROM gone))
SELECT w.order_id, order_date, order_total_amount, item_name, item_category, item_price,
       CASE WHEN t.order_id IS NULL THEN customer_name END AS customer_name,
       CASE WHEN t.order_id IS NULL THEN customer_city END AS customer_city,
       CASE WHEN t.order_id IS NULL THEN customer_state END AS customer_state,
       CASE WHEN t.order_id IS NULL THEN customer_country END AS customer_country,
       CASE WHEN t.order_id IS NULL THEN customer_registration_date END AS customer_registration_date,
       payment_amount, payment_method, shipping_method, updated_at
FROM wide_orders w LEFT JOIN theirs t ON t.order_id = w.order_id
