WITH cohorts AS (
  SELECT user_id,
         CAST(date_trunc('month', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS cm
  FROM shop_users WHERE created_at IS NOT NULL
), sizes AS (
  SELECT cm, count(*) AS cohort_size FROM cohorts GROUP BY cm
), active AS (
  SELECT DISTINCT o.user_id, c.cm,
    CAST((year(CAST(o.created_at AT TIME ZONE 'UTC' AS DATE)) * 12
          + month(CAST(o.created_at AT TIME ZONE 'UTC' AS DATE)))
         - (year(c.cm) * 12 + month(c.cm)) AS INTEGER) AS months_since
  FROM shop_orders o JOIN cohorts c ON o.user_id = c.user_id
  WHERE o.created_at IS NOT NULL
)
SELECT a.cm AS cohort_month, a.months_since, any_value(s.cohort_size) AS cohort_size,
       count(*) AS active_users,
       CAST(count(*) AS DOUBLE) / any_value(s.cohort_size) AS retention
FROM active a JOIN sizes s ON a.cm = s.cm
GROUP BY a.cm, a.months_since
