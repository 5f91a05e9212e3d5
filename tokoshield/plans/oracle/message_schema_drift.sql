
WITH m AS (
  SELECT message_id, any_value(publish_time) AS publish_time, any_value(data) AS data
  FROM order_messages GROUP BY message_id
), t AS (
  SELECT message_id, publish_time,
         CASE WHEN octet_length(data) > 0 THEN TRY(decode(data)) END AS txt
  FROM m
), o AS (
  SELECT message_id, publish_time, list_distinct(json_keys(txt)) AS keys
  FROM t WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), drift AS (
  SELECT message_id, publish_time, unnest(list_filter(keys, lambda k: NOT list_contains(
      ['order_id', 'user_id', 'product_id', 'product_name', 'quantity', 'amount',
       'amount_numeric', 'country', 'created_date', 'payment', 'platform', 'ip_address',
       'is_vpn', 'is_proxy'], k))) AS key_name, 'unexpected' AS kind
  FROM o
  UNION ALL
  SELECT message_id, publish_time, unnest(list_filter(
      ['order_id', 'user_id', 'product_id', 'quantity', 'amount', 'amount_numeric', 'country',
       'created_date', 'payment', 'is_vpn', 'is_proxy'],
      lambda k: NOT list_contains(keys, k))), 'missing'
  FROM o
)
SELECT key_name, kind, count(DISTINCT message_id) AS messages, min(publish_time) AS first_seen
FROM drift GROUP BY key_name, kind
