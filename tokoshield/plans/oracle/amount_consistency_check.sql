WITH checked AS (
  SELECT o.order_id, CAST(p.price * o.quantity AS DECIMAL(22, 2)) AS expected,
         o.amount_numeric, o.amount
  FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
  WHERE p.price IS NOT NULL
), flagged AS (
  SELECT *, coalesce(CAST(amount_numeric AS DECIMAL(22, 2)) = expected, false) AS numeric_ok,
         coalesce(amount = 'Rp.' || replace(format('{:,.2f}', expected), ',', '.'), false)
           AS label_ok
  FROM checked
)
SELECT * FROM flagged WHERE NOT numeric_ok OR NOT label_ok
