SELECT fraud_reasons,
       CAST(len(CASE WHEN fraud_reasons = '{}' THEN []::VARCHAR[]
            ELSE string_split(substr(fraud_reasons, 2, length(fraud_reasons) - 2), ',') END)
            AS INTEGER) AS reason_count,
       count(*) AS orders,
       CAST(sum(amount_numeric) AS BIGINT) AS amount
FROM shop_orders
WHERE status = 'frauds'
GROUP BY fraud_reasons
