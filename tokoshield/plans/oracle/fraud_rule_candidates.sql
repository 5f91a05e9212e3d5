WITH decided AS (
  SELECT order_id, bool_or(outcome = 'fraud') AS confirmed FROM shop_order_outcomes
  WHERE outcome IS NOT NULL AND order_id IS NOT NULL GROUP BY order_id
), traits AS (
  SELECT order_id, status, confirmed, unnest([
           {'n': 1, 't': 'country_code=' || country_code}, {'n': 2, 't': 'payment_method=' || payment_method},
           {'n': 3, 't': 'card_brand=' || card_brand}, {'n': 4, 't': 'card_country=' || card_country},
           {'n': 5, 't': 'ewallet_provider=' || ewallet_provider}, {'n': 6, 't': 'bank_code=' || bank_code},
           {'n': 7, 't': 'quantity=' || quantity}, {'n': 8, 't': 'product_id=' || product_id},
           {'n': 9, 't': 'hour=' || extract(hour FROM created_at)}]) AS trait
  FROM shop_orders LEFT JOIN decided USING (order_id)
), known AS (
  SELECT order_id, status, confirmed, trait.n AS n, trait.t AS t FROM traits WHERE trait.t IS NOT NULL
), sets AS (
  SELECT [t] AS traits, status, confirmed FROM known
  UNION ALL
  SELECT [a.t, b.t], a.status, a.confirmed FROM known a JOIN known b ON a.order_id = b.order_id AND a.n < b.n
  UNION ALL
  SELECT [a.t, b.t, c.t], a.status, a.confirmed
  FROM known a JOIN known b ON a.order_id = b.order_id AND a.n < b.n JOIN known c ON b.order_id = c.order_id AND b.n < c.n
)
SELECT traits, count(*) AS flagged_orders, count(confirmed) AS decided_orders,
       count(*) FILTER (WHERE confirmed) AS confirmed_orders,
       count(*) FILTER (WHERE confirmed AND status = 'genuine') AS missed_orders,
       count(*) FILTER (WHERE confirmed) / CAST(count(confirmed) AS DOUBLE) AS precision
FROM sets GROUP BY traits HAVING count(*) FILTER (WHERE confirmed) >= 20
