SELECT 'users' AS table_name, user_id AS row_key, created_at,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_day
FROM shop_users
WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
UNION ALL
SELECT 'products', product_id, created_at, CAST(created_at AT TIME ZONE 'UTC' AS DATE)
FROM shop_products
WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
