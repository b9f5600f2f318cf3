-- Five KPIs per month and plan against their targets, with the group's health score.
WITH g AS (
  SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, plan, sum(amount) AS revenue, avg(amount) AS avg_order,
         count(DISTINCT user_id)::DOUBLE AS customers, quantile_cont(days_from_signup_to_order, 0.5)::DOUBLE AS days_to_order, min(amount) AS lowest_amount
  FROM billing_orders GROUP BY 1, 2
), k AS (
  SELECT month, plan, 'revenue' AS name, revenue AS a, 100000.0::DOUBLE AS target, true AS higher FROM g
  UNION ALL SELECT month, plan, 'avg_order', avg_order, 130, true FROM g
  UNION ALL SELECT month, plan, 'customers', customers, 1000, true FROM g
  UNION ALL SELECT month, plan, 'days_to_order', days_to_order, 35, false FROM g
  UNION ALL SELECT month, plan, 'lowest_amount', lowest_amount, NULL, true FROM g
), s AS (
  SELECT *, CASE WHEN a IS NULL THEN 'ERROR' WHEN target IS NULL THEN 'NO_TARGET'
                 WHEN higher THEN CASE WHEN a >= target THEN 'GREEN' WHEN a >= target * 0.8 THEN 'YELLOW' ELSE 'RED' END
                 ELSE CASE WHEN a <= target THEN 'GREEN' WHEN a <= target / 0.9 THEN 'YELLOW' ELSE 'RED' END END AS status
  FROM k
)
SELECT month, plan, name, round(a, 2) AS actual, target, round(a - target, 2) AS variance,
       round((a - target) * 100 / target, 2) AS variance_pct, status,
       CASE WHEN a IS NULL THEN 'no numeric values' END AS error,
       round(100.0 * count(*) FILTER (status = 'GREEN') OVER (PARTITION BY month, plan) / 5, 1)::DOUBLE AS health_score
FROM s
