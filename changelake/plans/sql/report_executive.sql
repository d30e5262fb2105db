-- Orders, revenue and average order value per order month, each order once.
WITH v AS (SELECT order_id, updated_at, max(order_total_amount) AS amt, max(order_date) AS d FROM wide_orders GROUP BY order_id, updated_at),
o AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST) = 1)
SELECT date_trunc('month', d)::DATE AS month, count(*) AS orders, sum(amt) AS revenue,
       CASE WHEN count(amt) > 0 THEN sum(amt)::DOUBLE / count(amt) END AS avg_order_value
FROM o GROUP BY ALL
