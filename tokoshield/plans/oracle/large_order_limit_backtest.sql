WITH decided AS (
  SELECT order_id, bool_or(outcome = 'fraud') AS confirmed FROM shop_order_outcomes
  WHERE outcome IS NOT NULL AND order_id IS NOT NULL GROUP BY order_id
), judged AS (
  SELECT quantity, amount_numeric, confirmed FROM shop_orders JOIN decided USING (order_id)
), limits AS (
  SELECT * FROM (SELECT unnest([1, 2, 3, 5, 10, 50]) AS quantity_limit),
                (SELECT unnest([10000000, 50000000, 100000000, 500000000, 1000000000]) AS amount_limit)
), trials AS (
  SELECT quantity_limit, amount_limit, count(quantity) AS flagged_orders,
         count(*) FILTER (WHERE confirmed) AS confirmed_orders
  FROM limits LEFT JOIN judged ON quantity > quantity_limit AND amount_numeric > amount_limit
  GROUP BY ALL
)
SELECT CAST(quantity_limit AS BIGINT) AS quantity_limit, CAST(amount_limit AS BIGINT) AS amount_limit,
       flagged_orders, confirmed_orders,
       confirmed_orders / CAST(nullif(flagged_orders, 0) AS DOUBLE) AS precision,
       confirmed_orders / CAST(nullif((SELECT count(*) FROM judged WHERE confirmed), 0) AS DOUBLE) AS recall
FROM trials
