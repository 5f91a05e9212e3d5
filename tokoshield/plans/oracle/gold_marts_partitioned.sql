WITH days AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, status, product_id FROM shop_orders
), fraud_products AS (
  SELECT DISTINCT product_id FROM days WHERE status = 'frauds'
)
SELECT DISTINCT 'mart_daily_sales_performance' AS model, CAST(day AS VARCHAR) AS partition_value,
       1::BIGINT AS rows, 0::BIGINT AS unordered_rows
FROM days
UNION ALL
SELECT DISTINCT 'mart_fraud_prevented_revenue', CAST(CAST(date_trunc('month', day) AS DATE) AS VARCHAR), 1, 0
FROM days WHERE status = 'frauds'
UNION ALL
SELECT 'mart_fraud_by_product', CAST(CAST(floor(product_id / 1000) * 1000 AS BIGINT) AS VARCHAR), count(*), 0
FROM fraud_products GROUP BY ALL
