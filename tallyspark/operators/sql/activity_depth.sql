-- User-weeks since start by active days, channel users against other users.
WITH pop AS (SELECT DISTINCT user_id FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
w AS (
  SELECT CASE WHEN pop.user_id IS NOT NULL THEN 'channel_users' ELSE 'other_users' END AS segment, a.active_days, a.logins
  FROM weekly_activity a LEFT JOIN pop ON pop.user_id = a.user_id WHERE a.week >= DATE '2025-12-01'),
c AS (SELECT segment, active_days, count(*) AS user_weeks, avg(logins) AS l FROM w GROUP BY 1, 2)
SELECT segment, active_days, user_weeks,
       ((user_weeks * 2000 + sum(user_weeks) OVER (PARTITION BY segment)) // (2 * sum(user_weeks) OVER (PARTITION BY segment))) / 10.0 AS pct_of_segment,
       round(l, 2) AS avg_logins
FROM c
