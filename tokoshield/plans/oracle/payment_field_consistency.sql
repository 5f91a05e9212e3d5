WITH flagged AS (
  SELECT order_id, payment_method,
    list_filter([
      CASE WHEN (payment_method IN ('credit_card', 'debit_card')) IS TRUE
           THEN CASE WHEN card_brand IS NULL THEN 'card_brand' END
           ELSE CASE WHEN card_brand IS NOT NULL THEN 'card_brand' END END,
      CASE WHEN (payment_method IN ('credit_card', 'debit_card')) IS TRUE
           THEN CASE WHEN card_country IS NULL THEN 'card_country' END
           ELSE CASE WHEN card_country IS NOT NULL THEN 'card_country' END END,
      CASE WHEN (payment_method = 'virtual_account') IS TRUE
           THEN CASE WHEN bank_code IS NULL THEN 'bank_code' END
           ELSE CASE WHEN bank_code IS NOT NULL THEN 'bank_code' END END,
      CASE WHEN (payment_method = 'ewallet') IS TRUE
           THEN CASE WHEN ewallet_provider IS NULL THEN 'ewallet_provider' END
           ELSE CASE WHEN ewallet_provider IS NOT NULL THEN 'ewallet_provider' END END,
      CASE WHEN (payment_method IN ('credit_card', 'debit_card')) IS TRUE
           THEN CASE WHEN billing_address IS NULL THEN 'billing_address' END
           ELSE CASE WHEN billing_address IS NOT NULL THEN 'billing_address' END END
    ], lambda x: x IS NOT NULL) AS bad_fields
  FROM shop_orders
)
SELECT * FROM flagged WHERE len(bad_fields) > 0
