WITH v AS (
  SELECT 'shop_users' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'user_id' AS column_name,
         'null_key' AS reason, CAST(NULL AS INTEGER) AS value_length
  FROM shop_users WHERE user_id IS NULL
  UNION ALL SELECT 'shop_users', CAST(user_id AS VARCHAR), 'name', 'too_long', length(name)
  FROM shop_users WHERE length(name) > 255
  UNION ALL SELECT 'shop_users', CAST(user_id AS VARCHAR), 'email', 'too_long', length(email)
  FROM shop_users WHERE length(email) > 255
  UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR), 'product_id', 'null_key', NULL
  FROM shop_products WHERE product_id IS NULL
  UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR), 'product_name', 'too_long',
         length(product_name) FROM shop_products WHERE length(product_name) > 255
  UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR), 'category', 'too_long',
         length(category) FROM shop_products WHERE length(category) > 255
  UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR), 'price', 'out_of_range', NULL
  FROM shop_products WHERE abs(price) >= 10000000000
  UNION ALL SELECT 'shop_orders', order_id, 'order_id', 'null_key', NULL
  FROM shop_orders WHERE order_id IS NULL
  UNION ALL SELECT 'shop_orders', order_id, c.name, 'too_long', c.len
  FROM shop_orders, LATERAL (SELECT * FROM (VALUES
      ('amount', length(amount), 255), ('country_code', length(country_code), 100),
      ('payment_method', length(payment_method), 100), ('card_brand', length(card_brand), 50),
      ('card_country', length(card_country), 2), ('bank_code', length(bank_code), 20),
      ('ewallet_provider', length(ewallet_provider), 50),
      ('billing_address', length(billing_address), 255), ('status', length(status), 10),
      ('fraud_reasons', length(fraud_reasons), 100)) AS t(name, len, lim)) c
  WHERE c.len > c.lim
)
SELECT table_name, row_key, column_name, reason, CAST(value_length AS INTEGER) AS value_length
FROM v
