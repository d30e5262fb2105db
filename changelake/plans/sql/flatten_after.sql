-- Customer after images as top-level columns.
SELECT after_customer_id AS customer_id, after_customer_name AS customer_name, after_city AS city,
       after_state AS state, after_country AS country, after_registration_date AS registration_date, event_ts_ms
FROM customer_changes WHERE after_customer_id IS NOT NULL
