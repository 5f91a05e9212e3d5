WITH dates AS (
  SELECT DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date FROM shop_orders
)
SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS FIRST) AS BIGINT) AS date_id, date,
       CAST(year(date) AS BIGINT) AS year, CAST(quarter(date) AS BIGINT) AS quarter,
       CAST(month(date) AS BIGINT) AS month, CAST(day(date) AS BIGINT) AS day,
       strftime(date, '%A') AS day_of_week
FROM dates
