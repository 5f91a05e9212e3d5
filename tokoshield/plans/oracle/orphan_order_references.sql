SELECT o.order_id, o.user_id, o.product_id,
       (o.user_id IS NOT NULL AND u.user_id IS NULL) AS missing_user,
       (o.product_id IS NOT NULL AND p.product_id IS NULL) AS missing_product
FROM shop_orders o
LEFT JOIN shop_users u ON o.user_id = u.user_id
LEFT JOIN shop_products p ON o.product_id = p.product_id
WHERE (o.user_id IS NOT NULL AND u.user_id IS NULL)
   OR (o.product_id IS NOT NULL AND p.product_id IS NULL)
