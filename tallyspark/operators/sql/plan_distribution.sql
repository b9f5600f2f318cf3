-- Share of each tracked channel's users by account plan.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
c AS (
  SELECT p.channel, a.primary_plan_type, count(DISTINCT p.user_id) AS users
  FROM pop p JOIN accounts a ON a.user_id = p.user_id
  GROUP BY 1, 2)
SELECT channel, primary_plan_type, users,
       ((users * 2000 + sum(users) OVER (PARTITION BY channel)) // (2 * sum(users) OVER (PARTITION BY channel))) / 10.0 AS pct
FROM c
