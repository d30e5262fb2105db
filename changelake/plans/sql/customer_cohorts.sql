-- Customers by month of their first order and months since, over current orders.
WITH o AS (SELECT after_customer_id AS customer_id, after_order_date AS order_date, after_total_amount AS amount FROM order_changes WHERE after_order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
k AS (SELECT * FROM o WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM k GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS n FROM f GROUP BY cohort_month)
SELECT f.cohort_month, date_diff('month', f.cohort_month, k.order_date)::INT AS months_since, count(DISTINCT k.customer_id) AS customers, count(*) AS orders, coalesce(sum(k.amount), 0)::DECIMAL(22,2) AS revenue, count(DISTINCT k.customer_id) / any_value(s.n)::DOUBLE AS retention
FROM k JOIN f USING (customer_id) JOIN s ON s.cohort_month = f.cohort_month GROUP BY 1, 2
