SELECT order_id, product_id, quantity, amount_numeric, status, created_at
FROM shop_orders
WHERE amount_numeric > 2147483647
