SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date, count(*) AS orders,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_buyers
FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1
