-- Rows and distinct operations of the orders and items histories; refunds has none.
SELECT 'orders' AS "table", 'read' AS status, count(*) AS "rows", count(DISTINCT op) AS ops FROM order_changes
UNION ALL SELECT 'items', 'read', count(*), count(DISTINCT op) FROM item_changes
UNION ALL SELECT 'refunds', 'skipped', NULL, NULL
