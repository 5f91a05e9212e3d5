WITH rows AS (
  SELECT 'users' AS table_name, created_at FROM shop_users WHERE created_at IS NOT NULL
  UNION ALL SELECT 'products', created_at FROM shop_products WHERE created_at IS NOT NULL
  UNION ALL SELECT 'orders', created_at FROM shop_orders
)
SELECT table_name, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_day, count(*) AS rows,
       min(created_at) AS min_created_at, max(created_at) AS max_created_at
FROM rows
GROUP BY 1, 2
