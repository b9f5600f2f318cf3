-- Top 40 channel-country rows by users with each country's share of the channel.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')), snap AS (SELECT DISTINCT * FROM monthly_profiles WHERE month = DATE '2026-04-01'),
u AS (SELECT DISTINCT user_id, channel FROM pop),
c AS (SELECT u.channel, s.country, count(*) AS users FROM u JOIN snap s ON s.user_id = u.user_id
      WHERE s.country IS NOT NULL GROUP BY 1, 2)
SELECT channel, country, users,
       ((users * 2000 + sum(users) OVER (PARTITION BY channel)) // (2 * sum(users) OVER (PARTITION BY channel))) / 10.0 AS pct_of_channel
FROM c ORDER BY channel, users DESC, country LIMIT 40
