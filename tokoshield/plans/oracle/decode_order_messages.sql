WITH m AS (
  SELECT message_id, any_value(publish_time) AS publish_time, any_value(data) AS data
  FROM order_messages GROUP BY message_id
), t AS (
  SELECT message_id, publish_time,
         CASE WHEN octet_length(data) > 0 THEN TRY(decode(data)) END AS txt
  FROM m
), o AS (
  SELECT * FROM t WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), k AS (
  SELECT *,
    json_type(txt, '$.order_id') AS t_order_id, json_type(txt, '$.user_id') AS t_user_id,
    json_type(txt, '$.product_id') AS t_product_id,
    json_type(txt, '$.product_name') AS t_product_name,
    json_type(txt, '$.quantity') AS t_quantity, json_type(txt, '$.amount') AS t_amount,
    json_type(txt, '$.amount_numeric') AS t_amount_numeric,
    json_type(txt, '$.country') AS t_country, json_type(txt, '$.created_date') AS t_created_date,
    json_type(txt, '$.payment') AS t_payment, json_type(txt, '$.platform') AS t_platform,
    json_type(txt, '$.ip_address') AS t_ip_address, json_type(txt, '$.is_vpn') AS t_is_vpn,
    json_type(txt, '$.is_proxy') AS t_is_proxy
  FROM o
), ok AS (
  SELECT * FROM k
  WHERE t_order_id IS NOT NULL AND t_user_id IS NOT NULL AND t_product_id IS NOT NULL
    AND t_quantity IS NOT NULL AND t_amount IS NOT NULL AND t_amount_numeric IS NOT NULL
    AND t_country IS NOT NULL AND t_created_date IS NOT NULL AND t_payment IS NOT NULL
    AND t_is_vpn IS NOT NULL
    AND (t_is_proxy IS NOT NULL
         OR (t_is_vpn = 'BOOLEAN' AND CAST(json_extract(txt, '$.is_vpn') AS BOOLEAN)))
    AND (t_user_id = 'NULL' OR TRY_CAST(json_extract_string(txt, '$.user_id') AS BIGINT)
         IS NOT NULL AND t_user_id IN ('BIGINT', 'UBIGINT'))
    AND (t_product_id = 'NULL' OR TRY_CAST(json_extract_string(txt, '$.product_id') AS BIGINT)
         IS NOT NULL AND t_product_id IN ('BIGINT', 'UBIGINT'))
    AND t_quantity IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract_string(txt, '$.quantity') AS BIGINT) IS NOT NULL
    AND (t_amount_numeric = 'NULL'
         OR TRY_CAST(json_extract_string(txt, '$.amount_numeric') AS BIGINT) IS NOT NULL
            AND t_amount_numeric IN ('BIGINT', 'UBIGINT'))
    AND t_is_vpn IN ('NULL', 'BOOLEAN')
    AND (t_is_proxy IS NULL OR t_is_proxy IN ('NULL', 'BOOLEAN'))
    AND t_order_id = 'VARCHAR'
    AND t_amount IN ('NULL', 'VARCHAR') AND t_country IN ('NULL', 'VARCHAR')
    AND t_created_date IN ('NULL', 'VARCHAR')
    AND (t_product_name IS NULL OR t_product_name IN ('NULL', 'VARCHAR'))
    AND (t_platform IS NULL OR t_platform IN ('NULL', 'VARCHAR'))
    AND (t_ip_address IS NULL OR t_ip_address IN ('NULL', 'VARCHAR'))
    AND t_payment = 'OBJECT'
    AND json_type(txt, '$.payment.method') IN ('NULL', 'VARCHAR')
    AND json_type(txt, '$.payment.card_brand') IN ('NULL', 'VARCHAR')
    AND json_type(txt, '$.payment.card_country') IN ('NULL', 'VARCHAR')
    AND json_type(txt, '$.payment.ewallet_provider') IN ('NULL', 'VARCHAR')
    AND json_type(txt, '$.payment.bank_code') IN ('NULL', 'VARCHAR')
    AND json_type(txt, '$.payment.billing_address') IN ('NULL', 'VARCHAR')
    AND NOT (TRY_CAST(json_extract_string(txt, '$.quantity') AS BIGINT) > 5
             AND t_amount_numeric = 'NULL')
), decoded AS (
  SELECT message_id, publish_time,
    json_extract_string(txt, '$.order_id') AS order_id,
    CAST(json_extract_string(txt, '$.user_id') AS BIGINT) AS user_id,
    CAST(json_extract_string(txt, '$.product_id') AS BIGINT) AS product_id,
    json_extract_string(txt, '$.product_name') AS product_name,
    CAST(json_extract_string(txt, '$.quantity') AS BIGINT) AS quantity,
    json_extract_string(txt, '$.amount') AS amount,
    CAST(json_extract_string(txt, '$.amount_numeric') AS BIGINT) AS amount_numeric,
    json_extract_string(txt, '$.country') AS country,
    json_extract_string(txt, '$.created_date') AS created_date,
    struct_pack(method := json_extract_string(txt, '$.payment.method'),
                card_brand := json_extract_string(txt, '$.payment.card_brand'),
                card_country := json_extract_string(txt, '$.payment.card_country'),
                ewallet_provider := json_extract_string(txt, '$.payment.ewallet_provider'),
                bank_code := json_extract_string(txt, '$.payment.bank_code'),
                billing_address := json_extract_string(txt, '$.payment.billing_address'))
      AS payment,
    json_extract_string(txt, '$.platform') AS platform,
    json_extract_string(txt, '$.ip_address') AS ip_address,
    CAST(json_extract_string(txt, '$.is_vpn') AS BOOLEAN) AS is_vpn,
    CAST(json_extract_string(txt, '$.is_proxy') AS BOOLEAN) AS is_proxy
  FROM ok
)
SELECT * FROM decoded
