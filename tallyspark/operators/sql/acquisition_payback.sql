-- Payback of marketing spend per channel and signup month, by trying every month.
WITH spent AS (
  SELECT lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel, CAST(date_trunc('month', day) AS DATE) AS month,
         coalesce(sum(CAST(amount AS DECIMAL(18,2))), 0) AS spend
  FROM (SELECT DISTINCT ON (entry_id) * FROM acquisition_spend) GROUP BY 1, 2
), accounts AS (
  SELECT DISTINCT ON (user_id) user_id, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS channel,
         CAST(date_trunc('month', user_created_at) AS DATE) AS month
  FROM integrations WHERE user_created_at IS NOT NULL ORDER BY user_id, user_created_at, integration_id
), won AS (
  SELECT channel, month, count(*) AS accounts,
         count(*) FILTER (user_id IN (SELECT user_id FROM billing_orders WHERE new_conversion)) AS paying
  FROM accounts GROUP BY 1, 2
), cohorts AS (
  SELECT coalesce(s.channel, w.channel) AS channel, coalesce(s.month, w.month) AS month,
         coalesce(spend, 0) AS spend, coalesce(accounts, 0) AS accounts, coalesce(paying, 0) AS paying
  FROM spent s FULL JOIN won w ON s.channel = w.channel AND s.month = w.month
), sales AS (
  SELECT a.channel, a.month, datediff('month', a.month, CAST(o.ordered_at AS DATE)) AS k, sum(CAST(o.amount AS DECIMAL(18,2))) AS r
  FROM accounts a JOIN billing_orders o USING (user_id) WHERE o.ordered_at >= a.month GROUP BY 1, 2, 3
)
SELECT channel, month, spend::DOUBLE AS spend, accounts, paying, spend::DOUBLE / nullif(paying, 0) AS cost_per_paying,
       coalesce((SELECT sum(r) FROM sales s WHERE s.channel = c.channel AND s.month = c.month), 0)::DOUBLE AS revenue,
       (SELECT min(n) FROM range(0, 40) t(n) WHERE coalesce((SELECT sum(r) FROM sales s
          WHERE s.channel = c.channel AND s.month = c.month AND s.k <= n), 0) >= c.spend) AS payback_months
FROM cohorts c
