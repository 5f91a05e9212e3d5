WITH decided AS (
  SELECT order_id, bool_or(outcome = 'fraud') AS confirmed FROM shop_order_outcomes
  WHERE outcome IS NOT NULL AND order_id IS NOT NULL GROUP BY order_id
), flags AS (
  SELECT order_id, unnest(list_distinct(CASE WHEN fraud_reasons = '{}' THEN []::VARCHAR[]
           ELSE string_split(substr(fraud_reasons, 2, length(fraud_reasons) - 2), ',') END)) AS reason
  FROM shop_orders
)
SELECT reason, count(*) AS flagged_orders, count(confirmed) AS decided_orders,
       count(*) FILTER (WHERE confirmed) AS confirmed_orders,
       count(*) FILTER (WHERE confirmed) / CAST(count(*) AS DOUBLE) AS confirmed_share,
       count(*) FILTER (WHERE confirmed) / CAST(nullif(count(confirmed), 0) AS DOUBLE) AS precision
FROM flags LEFT JOIN decided USING (order_id)
GROUP BY reason
