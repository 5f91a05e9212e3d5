WITH daily AS (
  SELECT user_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n
  FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
), firsts AS (
  SELECT user_id, min(d) AS first_day FROM daily GROUP BY user_id
)
SELECT d AS order_date, CAST(sum(n) AS BIGINT) AS orders, count(*) AS buyers,
       count(*) FILTER (WHERE d = first_day) AS new_buyers,
       count(*) - count(*) FILTER (WHERE d = first_day) AS returning_buyers
FROM daily JOIN firsts USING (user_id)
GROUP BY d
