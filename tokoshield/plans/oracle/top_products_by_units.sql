WITH units AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units
  FROM shop_orders
  WHERE status = 'genuine' AND product_id IS NOT NULL
    AND created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY product_id
  ORDER BY units DESC, product_id ASC
  LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY u.units DESC, u.product_id ASC) AS INTEGER) AS rank,
       u.product_id, p.product_name, u.units
FROM units u LEFT JOIN shop_products p ON u.product_id = p.product_id
