SELECT product_id, product_name, category, price, created_at,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_day
FROM shop_products WHERE created_at IS NOT NULL
