WITH corrected AS (
  SELECT user_id, name, lower(trim(email)) AS email, created_at FROM shop_users
  WHERE email IS NOT NULL AND email <> lower(trim(email))
)
SELECT u.user_id, u.name, coalesce(c.email, u.email) AS email, u.created_at
FROM shop_users u LEFT JOIN corrected c ON u.user_id = c.user_id
UNION ALL
SELECT 9223372036854775000, 'Test Baru', 'baru@contoh.example',
       TIMESTAMPTZ '2026-05-24 12:00:00+00'
