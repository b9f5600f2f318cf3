-- Business metrics per month with orders; customers are looked up account by account.
WITH months AS (
  SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month,
         coalesce(sum(amount) FILTER (plan <> 'addon'), 0) AS mrr,
         count(DISTINCT user_id) FILTER (plan <> 'addon') AS subscribers
  FROM billing_orders GROUP BY 1
), won AS (
  SELECT month, count(*) AS won
  FROM (SELECT user_id, CAST(date_trunc('month', min(ordered_at)) AS DATE) AS month
        FROM billing_orders WHERE new_conversion GROUP BY 1) GROUP BY 1
), marketing AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, sum(amount) AS spend, sum(visitors) AS visitors
  FROM (SELECT DISTINCT ON (entry_id) * FROM acquisition_spend) GROUP BY 1
), active AS (
  SELECT CAST(date_trunc('month', week) AS DATE) AS month, sum(active_days) AS days,
         count(DISTINCT user_id) FILTER (active_days > 0) AS users
  FROM weekly_activity GROUP BY 1
), latest AS (
  SELECT m.month, o.user_id, CAST(max(o.ordered_at) AS DATE) AS ordered
  FROM months m JOIN billing_orders o ON o.ordered_at < m.month GROUP BY 1, 2
), customers AS (
  SELECT month, count(*) AS customers,
         count(*) FILTER (EXISTS (SELECT 1 FROM churn_details c WHERE c.user_id = l.user_id
           AND c.churned_at >= l.month AND c.churned_at < l.month + INTERVAL 1 MONTH)) AS gone
  FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM churn_details c WHERE c.user_id = l.user_id
                    AND c.churned_at >= l.ordered AND c.churned_at < l.month)
  GROUP BY 1
), sundays AS (
  SELECT month, (SELECT count(*) FROM range(month, month + INTERVAL 1 MONTH, INTERVAL 1 DAY) t(d) WHERE dayofweek(d) = 0) AS n
  FROM months
), all_of AS (
  SELECT *, 100.0 * gone / nullif(customers, 0) AS churn_rate
  FROM months LEFT JOIN won USING (month) LEFT JOIN marketing USING (month) LEFT JOIN active USING (month)
  LEFT JOIN customers USING (month) LEFT JOIN sundays USING (month)
)
SELECT month, coalesce(spend, 0) / nullif(won, 0) AS cac,
       100.0 * coalesce(won, 0) / nullif(visitors, 0) AS conversion_rate,
       days / (7.0 * n) / nullif(users, 0) AS dau_mau, churn_rate, mrr,
       mrr / nullif(subscribers, 0) * 0.8 / nullif(churn_rate / 100, 0) AS ltv
FROM all_of
