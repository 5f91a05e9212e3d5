SELECT u.user_id, u.name, u.email, u.created_at
FROM shop_users u
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = u.user_id)
