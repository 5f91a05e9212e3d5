SELECT payment_method, count(*) AS orders,
       CAST(quantile_disc(amount_numeric, 0.5) AS BIGINT) AS p50,
       CAST(quantile_disc(amount_numeric, 0.9) AS BIGINT) AS p90,
       CAST(quantile_disc(amount_numeric, 0.99) AS BIGINT) AS p99
FROM shop_orders WHERE amount_numeric IS NOT NULL
GROUP BY payment_method
