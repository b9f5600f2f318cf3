-- Channel users and outcomes for all sixteen subsets of four dimensions.
WITH f AS (
  SELECT u.*, coalesce(industry, '(none)') AS industry, coalesce(country, '(none)') AS country
  FROM {user_feature_flags} u
  LEFT JOIN (SELECT DISTINCT * FROM monthly_profiles WHERE month = DATE '2026-04-01') s USING (user_id)
)
SELECT coalesce(channel, '(total)') AS channel, coalesce(plan, '(total)') AS plan,
       coalesce(industry, '(total)') AS industry, coalesce(country, '(total)') AS country,
       count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (active) AS active,
       count(DISTINCT user_id) FILTER (segment) AS segment, count(DISTINCT user_id) FILTER (email) AS email,
       count(DISTINCT user_id) FILTER (converted) AS converted, count(DISTINCT user_id) FILTER (churned) AS churned
FROM f GROUP BY CUBE (channel, plan, industry, country)
