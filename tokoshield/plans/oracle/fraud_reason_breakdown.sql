WITH labelled AS (
  SELECT amount_numeric,
         list_distinct(CASE WHEN fraud_reasons = '{}' THEN []::VARCHAR[]
              ELSE string_split(substr(fraud_reasons, 2, length(fraud_reasons) - 2), ',') END)
           AS labels
  FROM shop_orders
), exploded AS (
  SELECT unnest(labels) AS reason, amount_numeric FROM labelled
), frauds AS (
  SELECT count(*) AS n FROM shop_orders WHERE status = 'frauds'
)
SELECT reason, count(*) AS orders, CAST(sum(amount_numeric) AS BIGINT) AS amount,
       CAST(count(*) AS DOUBLE) / NULLIF(any_value(frauds.n), 0) AS share_of_fraud_orders
FROM exploded, frauds
GROUP BY reason
