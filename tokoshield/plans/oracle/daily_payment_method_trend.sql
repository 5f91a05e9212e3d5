SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date, payment_method,
       count(*) AS orders,
       count(*) FILTER (WHERE status = 'frauds') AS fraud_orders,
       CAST(sum(amount_numeric) AS BIGINT) AS gross_revenue,
       CAST(sum(CASE WHEN status = 'genuine' THEN amount_numeric ELSE 0 END) AS BIGINT)
         AS net_revenue
FROM shop_orders
WHERE created_at IS NOT NULL
GROUP BY 1, 2
