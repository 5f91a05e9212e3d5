SELECT user_id, name, email, created_at, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_day
FROM shop_users WHERE created_at IS NOT NULL
