-- Events that turn the 2025-04-01 shipments snapshot into the 2025-04-28 one.
WITH e AS (SELECT coalesce(after_shipping_id, before_shipping_id) AS k, * FROM shipping_changes),
so AS (SELECT * FROM e WHERE event_ts_ms < 1743465600000
       QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
sn AS (SELECT * FROM e WHERE event_ts_ms < 1745798400000
       QUALIFY row_number() OVER (PARTITION BY k ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
o AS (SELECT after_shipping_id AS id, after_order_id AS order_id, after_shipping_method AS m FROM so WHERE op <> 'd' AND after_shipping_id IS NOT NULL),
n AS (SELECT after_shipping_id AS id, after_order_id AS order_id, after_shipping_method AS m FROM sn WHERE op <> 'd' AND after_shipping_id IS NOT NULL),
j AS (
  SELECT coalesce(n.id, o.id) AS shipping_id,
         CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd'
              WHEN o.order_id IS DISTINCT FROM n.order_id OR o.m IS DISTINCT FROM n.m THEN 'u' END AS op,
         o.id AS before_shipping_id, o.order_id AS before_order_id, o.m AS before_shipping_method,
         n.id AS after_shipping_id, n.order_id AS after_order_id, n.m AS after_shipping_method
  FROM o FULL OUTER JOIN n ON n.id = o.id
)
SELECT * FROM j WHERE op IS NOT NULL
