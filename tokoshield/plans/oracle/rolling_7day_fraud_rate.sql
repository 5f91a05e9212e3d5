WITH daily AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n,
         count(*) FILTER (WHERE status = 'frauds') AS f
  FROM shop_orders WHERE created_at IS NOT NULL GROUP BY 1
)
SELECT a.d AS order_date, any_value(a.n) AS orders_day,
       CAST(sum(b.n) AS BIGINT) AS orders_7d, CAST(sum(b.f) AS BIGINT) AS fraud_7d,
       CAST(sum(b.f) AS DOUBLE) / sum(b.n) AS fraud_rate_7d
FROM daily a JOIN daily b ON b.d BETWEEN a.d - 6 AND a.d
GROUP BY a.d
