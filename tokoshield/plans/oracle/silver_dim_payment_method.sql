SELECT DISTINCT payment_method, card_brand, card_country, bank_code, ewallet_provider
FROM shop_orders WHERE payment_method IS NOT NULL
