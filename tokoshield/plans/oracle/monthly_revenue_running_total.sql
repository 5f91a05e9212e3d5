WITH monthly AS (
  SELECT CAST(date_trunc('month', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS m,
         count(*) AS orders, CAST(coalesce(sum(amount_numeric), 0) AS BIGINT) AS net
  FROM shop_orders WHERE status = 'genuine' AND created_at IS NOT NULL GROUP BY 1
)
SELECT m AS order_month, orders, net AS net_revenue,
       CAST(sum(net) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_net_revenue
FROM monthly
