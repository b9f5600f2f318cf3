-- Share of each channel's users by snapshot industry (NULL is a group).
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')), snap AS (SELECT DISTINCT * FROM monthly_profiles WHERE month = DATE '2026-04-01'),
u AS (SELECT DISTINCT user_id, channel FROM pop),
c AS (SELECT u.channel, s.industry, count(*) AS users FROM u LEFT JOIN snap s ON s.user_id = u.user_id GROUP BY 1, 2)
SELECT channel, industry, users,
       ((users * 2000 + sum(users) OVER (PARTITION BY channel)) // (2 * sum(users) OVER (PARTITION BY channel))) / 10.0 AS pct_of_channel
FROM c
