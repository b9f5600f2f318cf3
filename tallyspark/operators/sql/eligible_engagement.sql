-- Eligible users per channel and the weekly-active share among them.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')), snap AS (SELECT DISTINCT * FROM monthly_profiles WHERE month = DATE '2026-04-01'), act AS (SELECT DISTINCT user_id FROM weekly_activity WHERE week = DATE '2026-04-12' AND wau),
u AS (SELECT DISTINCT user_id, channel FROM pop),
x AS (
  SELECT u.channel, count(DISTINCT u.user_id) AS total_users,
         count(DISTINCT CASE WHEN s.email_inline THEN u.user_id END) AS eligible,
         count(DISTINCT CASE WHEN s.email_inline AND act.user_id IS NOT NULL THEN u.user_id END) AS eligible_active
  FROM u LEFT JOIN snap s ON s.user_id = u.user_id LEFT JOIN act ON act.user_id = u.user_id
  GROUP BY 1)
SELECT *, CASE WHEN eligible > 0 THEN ((eligible_active * 2000 + eligible) // (2 * eligible)) / 10.0 END AS engagement_rate FROM x
