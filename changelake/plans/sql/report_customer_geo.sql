-- Customers, orders and revenue by country, state and city, with subtotals.
WITH o AS (SELECT after_order_id AS order_id, after_customer_id AS customer_id, after_total_amount AS total_amount
           FROM order_changes WHERE after_order_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
c AS (SELECT after_customer_id AS customer_id, after_country AS country, after_state AS state, after_city AS city
      FROM customer_changes WHERE after_customer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY after_customer_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
j AS (SELECT o.*, c.customer_id AS matched, c.country, c.state, c.city FROM o LEFT JOIN c ON c.customer_id = o.customer_id)
SELECT 3 AS level, country, state, city, count(DISTINCT matched) AS customers, count(*) AS orders, sum(total_amount) AS revenue FROM j GROUP BY country, state, city
UNION ALL SELECT 2, country, state, NULL, count(DISTINCT matched), count(*), sum(total_amount) FROM j GROUP BY country, state
UNION ALL SELECT 1, country, NULL, NULL, count(DISTINCT matched), count(*), sum(total_amount) FROM j GROUP BY country
UNION ALL SELECT 0, NULL, NULL, NULL, count(DISTINCT matched), count(*), sum(total_amount) FROM j
