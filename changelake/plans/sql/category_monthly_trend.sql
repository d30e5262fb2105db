-- Revenue per normalised category and order month against the previous month.
WITH lo AS (SELECT * FROM order_changes
            QUALIFY row_number() OVER (PARTITION BY coalesce(after_order_id, before_order_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
li AS (SELECT * FROM item_changes
       QUALIFY row_number() OVER (PARTITION BY coalesce(after_item_id, before_item_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
o AS (SELECT after_order_id AS order_id, date_trunc('month', after_order_date)::DATE AS month FROM lo WHERE op <> 'd' AND after_order_id IS NOT NULL),
i AS (SELECT after_order_id AS order_id, lower(regexp_replace(after_category, '^\s+|\s+$', '', 'g')) AS category, after_price AS price
      FROM li WHERE op <> 'd' AND after_item_id IS NOT NULL),
g AS (SELECT category, month, sum(price) AS revenue FROM i JOIN o ON o.order_id = i.order_id WHERE month IS NOT NULL GROUP BY ALL)
SELECT g.category, g.month, g.revenue, p.revenue AS prev_revenue, g.revenue - p.revenue AS change
FROM g LEFT JOIN g p ON p.category IS NOT DISTINCT FROM g.category AND p.month = (g.month - INTERVAL 1 MONTH)::DATE
