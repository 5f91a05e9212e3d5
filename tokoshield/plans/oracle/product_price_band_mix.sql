SELECT CASE WHEN p.price IS NULL THEN 'unknown'
            WHEN p.price < 1000000 THEN 'under_1m'
            WHEN p.price < 10000000 THEN '1m_10m'
            WHEN p.price < 100000000 THEN '10m_100m'
            WHEN p.price < 1000000000 THEN '100m_1b'
            ELSE '1b_plus' END AS band,
       count(DISTINCT o.product_id) AS products,
       count(*) AS orders,
       count(*) FILTER (WHERE o.status = 'frauds') AS fraud_orders,
       CAST(count(*) FILTER (WHERE o.status = 'frauds') AS DOUBLE) / count(*) AS fraud_rate,
       CAST(sum(o.amount_numeric) AS BIGINT) AS gross_revenue
FROM shop_orders o LEFT JOIN shop_products p ON o.product_id = p.product_id
GROUP BY 1
