SELECT payment_method, card_brand, card_country,
       count(*) AS orders,
       count(*) FILTER (WHERE status = 'frauds') AS fraud_orders,
       CAST(count(*) FILTER (WHERE status = 'frauds') AS DOUBLE) / count(*) AS fraud_rate,
       count(*) FILTER (WHERE list_contains(
           CASE WHEN fraud_reasons = '{}' THEN []::VARCHAR[]
                ELSE string_split(substr(fraud_reasons, 2, length(fraud_reasons) - 2), ',') END,
           'foreign_card_in_id')) AS foreign_card_flags,
       CAST(sum(amount_numeric) AS BIGINT) AS amount
FROM shop_orders
WHERE payment_method IN ('credit_card', 'debit_card')
GROUP BY payment_method, card_brand, card_country
