-- Weekly-active share by channel and snapshot plan.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')), snap AS (SELECT DISTINCT * FROM monthly_profiles WHERE month = DATE '2026-04-01'), act AS (SELECT DISTINCT user_id FROM weekly_activity WHERE week = DATE '2026-04-12' AND wau),
u AS (SELECT DISTINCT user_id, channel FROM pop),
x AS (
  SELECT u.channel, s.monthly_plan, count(DISTINCT u.user_id) AS total_users,
         count(DISTINCT CASE WHEN act.user_id IS NOT NULL THEN u.user_id END) AS wau_users
  FROM u LEFT JOIN snap s ON s.user_id = u.user_id LEFT JOIN act ON act.user_id = u.user_id
  GROUP BY 1, 2)
SELECT *, CASE WHEN total_users > 0 THEN ((wau_users * 2000 + total_users) // (2 * total_users)) / 10.0 END AS wau_pct FROM x
