-- Per table: whether its snapshot is written and how many keys it holds.
WITH t AS (
  SELECT 'customers' AS "table", count(DISTINCT after_customer_id) AS n FROM customer_changes
  UNION ALL SELECT 'orders', count(DISTINCT after_order_id) FROM order_changes
  UNION ALL SELECT 'items', count(DISTINCT after_item_id) FROM item_changes
  UNION ALL SELECT 'payments', count(DISTINCT after_payment_id) FROM payment_changes
  UNION ALL SELECT 'shippings', count(DISTINCT after_shipping_id) FROM shipping_changes
)
SELECT "table", CASE WHEN n > 0 THEN 'written' ELSE 'skipped' END AS status, n AS "rows" FROM t
