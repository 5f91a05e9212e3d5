SELECT country_code,
       count(*) AS orders,
       count(*) FILTER (WHERE status = 'frauds') AS fraud_orders,
       CAST(count(*) FILTER (WHERE status = 'frauds') AS DOUBLE) / count(*) AS fraud_rate,
       CAST(sum(amount_numeric) AS BIGINT) AS gross_revenue,
       CAST(sum(amount_numeric) FILTER (WHERE status = 'frauds') AS BIGINT) AS blocked_amount
FROM shop_orders
GROUP BY country_code
