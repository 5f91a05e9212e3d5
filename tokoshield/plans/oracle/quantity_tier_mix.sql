SELECT quantity,
       count(*) AS orders,
       count(*) FILTER (WHERE status = 'frauds') AS fraud_orders,
       count(*) FILTER (WHERE list_contains(
           CASE WHEN fraud_reasons = '{}' THEN []::VARCHAR[]
                ELSE string_split(substr(fraud_reasons, 2, length(fraud_reasons) - 2), ',') END,
           'high_qty_on_exp_products')) AS high_qty_flags,
       CAST(count(*) FILTER (WHERE status = 'frauds') AS DOUBLE) / count(*) AS fraud_rate,
       CAST(sum(quantity) AS BIGINT) AS units
FROM shop_orders
GROUP BY quantity
