-- Subscription revenue of every account in every month, compared with the month before.
WITH paid AS (
  SELECT user_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month, CAST(amount AS DECIMAL(18,2)) AS amount
  FROM billing_orders WHERE plan <> 'addon' AND amount IS NOT NULL
), months AS (
  SELECT CAST(m AS DATE) AS month FROM range((SELECT min(month) FROM paid)::TIMESTAMP,
    (SELECT max(month) FROM paid) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)
), grid AS (
  SELECT u.user_id, m.month, coalesce(sum(p.amount), 0) AS r
  FROM (SELECT DISTINCT user_id FROM paid) u CROSS JOIN months m
  LEFT JOIN paid p ON p.user_id = u.user_id AND p.month = m.month GROUP BY 1, 2
), moves AS (
  SELECT month, r, coalesce(lag(r) OVER w, 0) AS p, coalesce(max(abs(r)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS had
  FROM grid WINDOW w AS (PARTITION BY user_id ORDER BY month)
)
SELECT month, sum(r)::DOUBLE AS mrr,
       coalesce(sum(r) FILTER (p = 0 AND NOT had), 0)::DOUBLE AS new_mrr,
       coalesce(sum(r) FILTER (p = 0 AND had), 0)::DOUBLE AS reactivated,
       coalesce(sum(r - p) FILTER (p <> 0 AND r <> 0 AND r > p), 0)::DOUBLE AS expansion,
       coalesce(sum(r - p) FILTER (p <> 0 AND r <> 0 AND r < p), 0)::DOUBLE AS contraction,
       coalesce(sum(-p) FILTER (p <> 0 AND r = 0), 0)::DOUBLE AS churned
FROM moves GROUP BY month
