-- Lines, revenue and in-category rank per category and item name.
WITH o AS (SELECT after_order_id AS order_id FROM order_changes WHERE after_order_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY after_order_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
i AS (SELECT after_order_id AS order_id, after_category AS category, after_item_name AS item_name, after_price AS price
      FROM item_changes WHERE after_item_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY after_item_id ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
g AS (SELECT category, item_name, count(*) AS lines, sum(price) AS revenue FROM i WHERE order_id IN (SELECT order_id FROM o) GROUP BY ALL)
SELECT category, item_name, lines, revenue, dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST)::INTEGER AS rank FROM g
