
WITH m AS (
  SELECT message_id, any_value(publish_time) AS publish_time, any_value(data) AS data
  FROM order_messages GROUP BY message_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY data ORDER BY publish_time, message_id) AS rk,
         count(*) OVER (PARTITION BY data) AS copies,
         min(publish_time) OVER (PARTITION BY data) AS first_published,
         max(publish_time) OVER (PARTITION BY data) AS last_published
  FROM m
), firsts AS (
  SELECT *, CASE WHEN octet_length(data) > 0 THEN TRY(decode(data)) END AS txt
  FROM ranked WHERE rk = 1 AND copies >= 2
)
SELECT message_id AS first_message_id, copies, first_published, last_published,
       CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                 AND json_type(txt, '$.order_id') = 'VARCHAR'
            THEN json_extract_string(txt, '$.order_id') END AS order_id
FROM firsts
