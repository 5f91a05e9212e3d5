WITH per_user AS (
  SELECT user_id, count(*) AS orders, count(*) FILTER (WHERE status = 'frauds') AS fraud_orders,
         sum(amount_numeric) FILTER (WHERE status = 'genuine') AS genuine_spend,
         min(created_at) AS first_order_at, max(created_at) AS last_order_at
  FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT u.user_id, coalesce(p.orders, 0) AS orders, coalesce(p.fraud_orders, 0) AS fraud_orders,
       CAST(coalesce(p.genuine_spend, 0) AS BIGINT) AS genuine_spend,
       p.first_order_at, p.last_order_at,
       CAST(floor((epoch(p.first_order_at) - epoch(u.created_at)) / 86400) AS BIGINT)
         AS days_to_first_order
FROM shop_users u LEFT JOIN per_user p ON u.user_id = p.user_id
