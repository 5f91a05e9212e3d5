WITH per_user AS (
  SELECT user_id, count(*) AS fraud_orders, CAST(sum(amount_numeric) AS BIGINT) AS blocked_amount
  FROM shop_orders WHERE status = 'frauds' AND user_id IS NOT NULL GROUP BY user_id
), top AS (
  SELECT * FROM per_user ORDER BY blocked_amount DESC NULLS LAST, user_id ASC LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY t.blocked_amount DESC NULLS LAST, t.user_id ASC)
            AS INTEGER) AS rank,
       t.user_id, u.name, t.fraud_orders, t.blocked_amount
FROM top t LEFT JOIN shop_users u ON t.user_id = u.user_id
