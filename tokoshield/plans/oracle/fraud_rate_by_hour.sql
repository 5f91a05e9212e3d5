SELECT CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS orders,
       count(*) FILTER (WHERE status = 'frauds') AS fraud_orders,
       CAST(count(*) FILTER (WHERE status = 'frauds') AS DOUBLE) / count(*) AS fraud_rate,
       CAST(sum(amount_numeric) AS BIGINT) AS gross_revenue
FROM shop_orders
GROUP BY 1
