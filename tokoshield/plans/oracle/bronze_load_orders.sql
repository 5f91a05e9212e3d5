SELECT order_id, user_id, product_id, quantity, amount, amount_numeric, country_code,
       payment_method, card_brand, card_country, bank_code, ewallet_provider, billing_address,
       status, fraud_reasons, created_at, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_day
FROM shop_orders
