-- Per load date: fanned-out sum against each order version counted once.
WITH v AS (SELECT order_id, updated_at, count(*) AS n, sum(order_total_amount) AS fanned, max(order_total_amount) AS once
           FROM wide_orders GROUP BY order_id, updated_at)
SELECT CAST(updated_at AS DATE) AS load_date, sum(n) AS "rows", sum(fanned)::DECIMAL(22,2) AS fanned_sum, sum(once)::DECIMAL(22,2) AS once_sum,
       CASE WHEN sum(once) <> 0 THEN sum(fanned)::DOUBLE / sum(once)::DOUBLE END AS overcount
FROM v GROUP BY ALL
