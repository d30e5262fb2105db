-- Warehouse rows superseded by a later append of the same order hidden; repeats once.
WITH n AS (SELECT *, max(updated_at) OVER (PARTITION BY order_id) AS newest FROM wide_orders)
SELECT DISTINCT order_id, order_date, order_total_amount, item_name, item_category, item_price, customer_name, customer_city, customer_state, customer_country, customer_registration_date, payment_amount, payment_method, shipping_method, updated_at::TIMESTAMP AS updated_at
FROM n WHERE updated_at IS NOT DISTINCT FROM newest
