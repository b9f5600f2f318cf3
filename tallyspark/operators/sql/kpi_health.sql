-- KPI colour counts and health score of the orders KPIs.
WITH s AS (
WITH p AS (
  SELECT amount, CAST(order_id AS DOUBLE) AS order_id, CAST(user_id AS VARCHAR) AS user_text,
         CAST(days_from_signup_to_order AS DOUBLE) AS days
  FROM billing_orders),
v AS (
  SELECT 'revenue' AS name, sum(amount) AS a, 30000000.0::DOUBLE AS target, true AS hib FROM p
  UNION ALL SELECT 'avg_order', avg(amount), 400.0::DOUBLE, true FROM p
  UNION ALL SELECT 'orders', count(order_id), 200000.0::DOUBLE, true FROM p
  UNION ALL SELECT 'customers', count(DISTINCT user_text), 100000.0::DOUBLE, true FROM p
  UNION ALL SELECT 'days_to_order', quantile_cont(days, 0.5), 30.0::DOUBLE, false FROM p
  UNION ALL SELECT 'plan_total', NULL, 10.0::DOUBLE, true
  UNION ALL SELECT 'lowest_amount', min(amount), NULL::DOUBLE, true FROM p)
SELECT name, round(a, 2) AS actual, target,
       CASE WHEN a IS NOT NULL AND target IS NOT NULL THEN round(a - target, 2) END AS variance,
       CASE WHEN a IS NOT NULL AND target IS NOT NULL THEN CASE WHEN target = 0 THEN 0 ELSE round((a - target) * 100 / target, 2) END END AS variance_pct,
       CASE WHEN a IS NULL THEN 'ERROR' WHEN target IS NULL THEN 'NO_TARGET'
            WHEN hib THEN CASE WHEN a >= target THEN 'GREEN' WHEN a >= target * 0.8 THEN 'YELLOW' ELSE 'RED' END
            ELSE CASE WHEN a <= target THEN 'GREEN' WHEN a <= target / 0.9 THEN 'YELLOW' ELSE 'RED' END END AS status
FROM v
)
SELECT count(*)::INTEGER AS total_kpis, count(*) FILTER (WHERE status = 'GREEN')::INTEGER AS green,
       count(*) FILTER (WHERE status = 'YELLOW')::INTEGER AS yellow, count(*) FILTER (WHERE status = 'RED')::INTEGER AS red,
       ((count(*) FILTER (WHERE status = 'GREEN') * 2000 + count(*)) // (2 * count(*))) / 10.0 AS health_score
FROM s
