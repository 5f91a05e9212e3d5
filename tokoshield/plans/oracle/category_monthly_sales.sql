SELECT CAST(date_trunc('month', CAST(o.created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE)
         AS order_month,
       coalesce(lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')), 'unknown')
         AS category_key,
       count(*) AS orders,
       count(*) FILTER (WHERE o.status = 'genuine') AS genuine_orders,
       CAST(coalesce(sum(o.amount_numeric) FILTER (WHERE o.status = 'genuine'), 0) AS BIGINT)
         AS genuine_revenue,
       CAST(sum(CASE WHEN o.status = 'genuine' THEN o.quantity ELSE 0 END) AS BIGINT)
         AS genuine_units
FROM shop_orders o LEFT JOIN shop_products p ON o.product_id = p.product_id
WHERE o.created_at IS NOT NULL
GROUP BY 1, 2
