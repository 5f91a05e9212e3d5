SELECT 'dim_date' AS model, 'silver' AS layer,
       (SELECT count(DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE))
               + max(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END) FROM shop_orders) AS rows
UNION ALL SELECT 'dim_payment_method', 'silver', (SELECT count(*) FROM (
  SELECT DISTINCT payment_method, card_brand, card_country, bank_code, ewallet_provider
  FROM shop_orders WHERE payment_method IS NOT NULL))
UNION ALL SELECT 'dim_products', 'silver', (SELECT count(*) FROM shop_products)
UNION ALL SELECT 'dim_users', 'silver', (SELECT count(*) FROM shop_users)
UNION ALL SELECT 'fact_order', 'silver', (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'mart_daily_sales_performance', 'gold',
  (SELECT count(DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE))
          + max(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END) FROM shop_orders)
UNION ALL SELECT 'mart_fraud_by_product', 'gold', (SELECT count(*) FROM (
  SELECT product_id FROM shop_orders GROUP BY product_id
  HAVING count(*) FILTER (WHERE status = 'frauds') > 0))
UNION ALL SELECT 'mart_fraud_prevented_revenue', 'gold', (SELECT count(*) FROM (
  SELECT DISTINCT date_trunc('month', CAST(created_at AT TIME ZONE 'UTC' AS DATE))
  FROM shop_orders WHERE status = 'frauds'))
UNION ALL SELECT 'mart_payment_method_analysis', 'gold', (SELECT count(*) FROM (
  SELECT DISTINCT payment_method FROM shop_orders))
