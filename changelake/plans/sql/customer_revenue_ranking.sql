-- Top 100 customers by revenue of their current orders.
WITH lo AS (SELECT * FROM order_changes
            QUALIFY row_number() OVER (PARTITION BY coalesce(after_order_id, before_order_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
lc AS (SELECT * FROM customer_changes
       QUALIFY row_number() OVER (PARTITION BY coalesce(after_customer_id, before_customer_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
g AS (SELECT after_customer_id AS customer_id, count(*) AS orders, sum(after_total_amount) AS revenue
      FROM lo WHERE op <> 'd' AND after_order_id IS NOT NULL AND after_customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT g.*, c.after_customer_name AS customer_name,
             row_number() OVER (ORDER BY revenue DESC NULLS LAST, g.customer_id) AS rank
      FROM g LEFT JOIN (SELECT * FROM lc WHERE op <> 'd' AND after_customer_id IS NOT NULL) c ON c.after_customer_id = g.customer_id)
SELECT rank::INTEGER AS rank, customer_id, customer_name, orders, revenue FROM r WHERE rank <= 100
