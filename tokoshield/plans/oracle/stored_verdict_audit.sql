WITH audited AS (
  SELECT order_id, status,
    list_filter([
      CASE WHEN country_code IS DISTINCT FROM 'ID' THEN 'outside_indonesia' END,
      CASE WHEN coalesce(payment_method IN ('credit_card', 'debit_card'), false)
                AND card_country IS DISTINCT FROM 'ID'
                AND country_code IS NOT DISTINCT FROM 'ID' THEN 'foreign_card_in_id' END,
      CASE WHEN coalesce(quantity > 5 AND amount_numeric > 100000000, false)
           THEN 'high_qty_on_exp_products' END
    ], lambda x: x IS NOT NULL) AS expected_labels,
    CASE WHEN fraud_reasons = '{}' THEN []::VARCHAR[]
         ELSE string_split(substr(fraud_reasons, 2, length(fraud_reasons) - 2), ',') END
      AS stored_labels
  FROM shop_orders
)
SELECT order_id, expected_labels, stored_labels, status
FROM audited
WHERE len(list_filter(expected_labels, lambda x: NOT list_contains(stored_labels, x))) > 0
   OR len(list_filter(stored_labels, lambda x: x IN ('outside_indonesia', 'foreign_card_in_id',
                                                'high_qty_on_exp_products')
                                          AND NOT list_contains(expected_labels, x))) > 0
   OR ((status IS NOT DISTINCT FROM 'frauds') <> (len(stored_labels) > 0))
