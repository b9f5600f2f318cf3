-- Commerce-level and high-value users per channel.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')), snap AS (SELECT DISTINCT * FROM monthly_profiles WHERE month = DATE '2026-04-01'),
u AS (SELECT DISTINCT user_id, channel FROM pop),
x AS (
  SELECT u.channel, count(*) AS total,
         count(*) FILTER (WHERE s.ecomm_level IS NOT NULL AND s.ecomm_level <> '') AS ecomm_users,
         count(*) FILTER (WHERE s.is_high_value) AS high_value_users
  FROM u LEFT JOIN snap s ON s.user_id = u.user_id GROUP BY 1)
SELECT channel, total, ecomm_users, ((ecomm_users * 2000 + total) // (2 * total)) / 10.0 AS ecomm_pct,
       high_value_users, ((high_value_users * 2000 + total) // (2 * total)) / 10.0 AS high_value_pct
FROM x
