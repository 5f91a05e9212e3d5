SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm,
       count(DISTINCT user_id) AS accounts,
       list_sort(list_distinct(list(user_id))) AS user_ids,
       min(created_at) AS first_created_at
FROM shop_users
WHERE email IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT user_id) >= 2
