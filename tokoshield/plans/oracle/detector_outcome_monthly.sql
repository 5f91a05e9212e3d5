WITH decided AS (
  SELECT order_id, bool_or(outcome = 'fraud') AS confirmed FROM shop_order_outcomes
  WHERE outcome IS NOT NULL AND order_id IS NOT NULL GROUP BY order_id
), judged AS (
  SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS order_month, amount_numeric,
         CASE WHEN status = 'frauds' AND confirmed THEN 'caught'
              WHEN status = 'genuine' AND confirmed THEN 'missed'
              WHEN status = 'frauds' THEN 'wrongly_flagged' END AS kind
  FROM shop_orders JOIN decided USING (order_id)
)
SELECT order_month, count(*) AS decided_orders,
       count(*) FILTER (WHERE kind = 'caught') AS caught_orders,
       count(*) FILTER (WHERE kind = 'missed') AS missed_orders,
       count(*) FILTER (WHERE kind = 'wrongly_flagged') AS wrongly_flagged_orders,
       CAST(coalesce(sum(amount_numeric) FILTER (WHERE kind = 'caught'), 0) AS BIGINT) AS caught_amount,
       CAST(coalesce(sum(amount_numeric) FILTER (WHERE kind = 'missed'), 0) AS BIGINT) AS missed_amount,
       CAST(coalesce(sum(amount_numeric) FILTER (WHERE kind = 'wrongly_flagged'), 0) AS BIGINT)
         AS wrongly_flagged_amount
FROM judged GROUP BY order_month
