WITH placed AS (
  SELECT * FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT order_id, count(*) OVER earlier AS earlier_orders,
       count(*) FILTER (WHERE status = 'frauds') OVER earlier AS earlier_fraud_orders,
       CAST(coalesce(sum(amount_numeric) OVER earlier, 0) AS BIGINT) AS earlier_amount,
       CAST(epoch(created_at) - epoch(max(created_at) OVER earlier) AS BIGINT) AS seconds_since_last,
       created_at = min(created_at) OVER (PARTITION BY user_id, country_code) AS new_country
FROM placed
WINDOW earlier AS (PARTITION BY user_id ORDER BY created_at
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
