WITH per_user AS (
  SELECT user_id,
         CAST(floor((epoch(TIMESTAMPTZ '2026-05-18 00:00:00+00') - epoch(max(created_at)))
                    / 86400) AS BIGINT) AS recency_days,
         count(*) AS frequency, CAST(sum(amount_numeric) AS BIGINT) AS monetary
  FROM shop_orders
  WHERE status = 'genuine' AND user_id IS NOT NULL AND created_at IS NOT NULL
    AND amount_numeric IS NOT NULL
  GROUP BY user_id
), n AS (SELECT count(*) AS n FROM per_user),
scored AS (
  SELECT p.*,
    CAST(1 + floor(5 * (SELECT count(*) FROM per_user q WHERE q.recency_days > p.recency_days)
                   / n.n) AS INTEGER) AS r_score,
    CAST(1 + floor(5 * (SELECT count(*) FROM per_user q WHERE q.frequency < p.frequency)
                   / n.n) AS INTEGER) AS f_score,
    CAST(1 + floor(5 * (SELECT count(*) FROM per_user q WHERE q.monetary < p.monetary)
                   / n.n) AS INTEGER) AS m_score
  FROM per_user p, n
)
SELECT user_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)
         AS segment
FROM scored
