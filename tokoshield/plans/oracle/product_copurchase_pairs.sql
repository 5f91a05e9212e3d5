WITH bought AS (
  SELECT DISTINCT user_id, product_id FROM shop_orders
  WHERE status = 'genuine' AND user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS buyers
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY 1, 2
HAVING count(*) >= 3
