SELECT user_id, name, email, created_at AS customer_since FROM shop_users
