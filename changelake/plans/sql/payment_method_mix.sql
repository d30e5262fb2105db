-- Share of current payments and amounts by normalised method.
WITH lp AS (SELECT * FROM payment_changes
            QUALIFY row_number() OVER (PARTITION BY coalesce(after_payment_id, before_payment_id) ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1),
p AS (SELECT lower(regexp_replace(after_payment_method, '^\s+|\s+$', '', 'g')) AS method, after_payment_amount AS amount
      FROM lp WHERE op <> 'd' AND after_payment_id IS NOT NULL)
SELECT method, count(*) AS payments, sum(amount) AS amount, count(*)::DOUBLE / sum(count(*)) OVER () AS share FROM p GROUP BY method
