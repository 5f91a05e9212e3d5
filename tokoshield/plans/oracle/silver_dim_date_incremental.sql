WITH first_dates AS (
  SELECT DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date FROM shop_orders
  WHERE created_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
), first_dim AS (
  SELECT row_number() OVER (ORDER BY date ASC NULLS FIRST) AS date_id, date FROM first_dates
), all_dates AS (
  SELECT DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date FROM shop_orders
), new_dates AS (
  SELECT a.date FROM all_dates a
  WHERE NOT EXISTS (SELECT 1 FROM first_dim f WHERE f.date IS NOT DISTINCT FROM a.date)
), dim AS (
  SELECT date_id, date FROM first_dim
  UNION ALL
  SELECT (SELECT coalesce(max(date_id), 0) FROM first_dim)
           + row_number() OVER (ORDER BY date ASC NULLS FIRST), date
  FROM new_dates
)
SELECT CAST(date_id AS BIGINT) AS date_id, date,
       CAST(year(date) AS BIGINT) AS year, CAST(quarter(date) AS BIGINT) AS quarter,
       CAST(month(date) AS BIGINT) AS month, CAST(day(date) AS BIGINT) AS day,
       strftime(date, '%A') AS day_of_week
FROM dim
