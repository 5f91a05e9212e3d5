WITH tests AS (
WITH fact AS (
  SELECT order_id, product_id, status, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d
  FROM shop_orders
), daily AS (
  SELECT d FROM fact GROUP BY d
), by_product AS (
  SELECT f.product_id, p.product_name, p.category
  FROM fact f LEFT JOIN shop_products p ON f.product_id = p.product_id
  GROUP BY f.product_id, p.product_name, p.category
  HAVING count(DISTINCT CASE WHEN f.status = 'frauds' THEN f.order_id END) > 0
), prevented AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS m, sum(1) AS n
  FROM fact WHERE status = 'frauds' GROUP BY 1
), methods AS (
  SELECT payment_method FROM shop_orders GROUP BY payment_method
)
SELECT 'dim_users' AS model, 'unique' AS test, 'user_id' AS column_names,
       (SELECT count(*) FROM (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL
                              GROUP BY user_id HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'dim_users', 'not_null', 'user_id',
       (SELECT count(*) FROM shop_users WHERE user_id IS NULL)
UNION ALL SELECT 'dim_products', 'unique', 'product_id',
       (SELECT count(*) FROM (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL
                              GROUP BY product_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_products', 'not_null', 'product_id',
       (SELECT count(*) FROM shop_products WHERE product_id IS NULL)
UNION ALL SELECT 'fact_order', 'unique_combination', 'order_id',
       (SELECT count(*) FROM (SELECT order_id FROM fact GROUP BY order_id HAVING count(*) > 1))
UNION ALL SELECT 'fact_order', 'not_null', 'order_id',
       (SELECT count(*) FROM fact WHERE order_id IS NULL)
UNION ALL SELECT 'mart_daily_sales_performance', 'unique', 'order_date',
       (SELECT count(*) FROM (SELECT d FROM daily WHERE d IS NOT NULL GROUP BY d
                              HAVING count(*) > 1))
UNION ALL SELECT 'mart_daily_sales_performance', 'not_null', 'order_date',
       (SELECT count(*) FROM daily WHERE d IS NULL)
UNION ALL SELECT 'mart_daily_sales_performance', 'not_null', 'year',
       (SELECT count(*) FROM daily WHERE d IS NULL)
UNION ALL SELECT 'mart_daily_sales_performance', 'not_null', 'month',
       (SELECT count(*) FROM daily WHERE d IS NULL)
UNION ALL SELECT 'mart_daily_sales_performance', 'not_null', 'quarter',
       (SELECT count(*) FROM daily WHERE d IS NULL)
UNION ALL SELECT 'mart_fraud_by_product', 'not_null', 'product_id',
       (SELECT count(*) FROM by_product WHERE product_id IS NULL)
UNION ALL SELECT 'mart_fraud_by_product', 'not_null', 'product_name',
       (SELECT count(*) FROM by_product WHERE product_name IS NULL)
UNION ALL SELECT 'mart_fraud_prevented_revenue', 'unique', 'order_month',
       (SELECT count(*) FROM (SELECT m FROM prevented WHERE m IS NOT NULL GROUP BY m
                              HAVING count(*) > 1))
UNION ALL SELECT 'mart_fraud_prevented_revenue', 'not_null', 'order_month',
       (SELECT count(*) FROM prevented WHERE m IS NULL)
UNION ALL SELECT 'mart_fraud_prevented_revenue', 'not_null', 'monthly_fraud_prevented_revenue',
       (SELECT count(*) FROM prevented p
        WHERE (SELECT sum(amount_numeric) FROM shop_orders o
               WHERE o.status = 'frauds'
                 AND CAST(date_trunc('month', CAST(o.created_at AT TIME ZONE 'UTC' AS DATE))
                          AS DATE) IS NOT DISTINCT FROM p.m) IS NULL)
UNION ALL SELECT 'mart_payment_method_analysis', 'not_null', 'payment_method',
       (SELECT count(*) FROM methods WHERE payment_method IS NULL)
)
SELECT model, test, column_names, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM tests
