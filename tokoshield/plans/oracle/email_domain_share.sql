WITH normed AS (
  SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM shop_users
), domains AS (
  SELECT user_id, regexp_extract(e, '@([^@]*)$', 1) AS domain FROM normed
  WHERE e IS NOT NULL AND e LIKE '%@%'
)
SELECT domain, count(DISTINCT user_id) AS users,
       CAST(count(DISTINCT user_id) AS DOUBLE)
         / (SELECT count(DISTINCT user_id) FROM domains) AS share
FROM domains GROUP BY domain
