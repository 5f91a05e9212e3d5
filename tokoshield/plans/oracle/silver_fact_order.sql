WITH dates AS (
  SELECT DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date FROM shop_orders
), dim AS (
  SELECT row_number() OVER (ORDER BY date ASC NULLS FIRST) AS date_id, date FROM dates
)
SELECT o.order_id, o.user_id, o.product_id, CAST(d.date_id AS BIGINT) AS date_id, o.quantity,
       o.amount_numeric, o.country_code, o.payment_method,
       coalesce(o.card_brand, 'NONE') AS card_brand,
       coalesce(o.card_country, 'NONE') AS card_country,
       coalesce(o.bank_code, 'NONE') AS bank_code,
       coalesce(o.ewallet_provider, 'NONE') AS ewallet_provider,
       coalesce(o.billing_address, 'NONE') AS billing_address,
       o.status, o.fraud_reasons,
       CAST(hour(o.created_at AT TIME ZONE 'UTC') AS BIGINT) AS created_hour,
       o.created_at AS last_updated
FROM shop_orders o
LEFT JOIN dim d ON CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) = d.date
