WITH o AS (
  SELECT user_id, epoch(created_at) AS t FROM shop_orders
  WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), counted AS (
  SELECT user_id, t,
         count(*) OVER (PARTITION BY user_id ORDER BY t
                        RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS n
  FROM o
), per_user AS (
  SELECT user_id, max(n) AS max_orders_1h, count(*) AS orders FROM counted GROUP BY user_id
)
SELECT p.user_id, p.max_orders_1h,
       to_timestamp(min(c.t) FILTER (WHERE c.n = p.max_orders_1h)) AS burst_start, p.orders
FROM per_user p JOIN counted c ON p.user_id = c.user_id
WHERE p.max_orders_1h >= 5
GROUP BY p.user_id, p.max_orders_1h, p.orders
