-- Treated users and the mean of the controls of their class, user by user.
WITH users AS (
  SELECT DISTINCT user_id, plan, industry, is_high_value, analyzer, active, segment, email, converted
  FROM {user_feature_flags} f
  JOIN (SELECT DISTINCT * FROM monthly_profiles WHERE month = DATE '2026-04-01') s USING (user_id)
), long AS (
  UNPIVOT (SELECT * REPLACE (active::INT AS active, segment::INT AS segment, email::INT AS email, converted::INT AS converted) FROM users)
  ON active, segment, email, converted INTO NAME outcome VALUE hit
), controls AS (
  SELECT outcome, plan, industry, is_high_value, avg(hit) AS share FROM long WHERE NOT analyzer GROUP BY ALL
)
SELECT l.outcome, count(c.share) AS matched_users, count(*) - count(c.share) AS unmatched_users,
       100 * avg(hit) FILTER (c.share IS NOT NULL) AS treated_pct, 100 * avg(c.share) AS control_pct,
       100 * avg(hit - c.share) AS difference
FROM long l LEFT JOIN controls c ON c.outcome = l.outcome AND c.plan IS NOT DISTINCT FROM l.plan
  AND c.industry IS NOT DISTINCT FROM l.industry AND c.is_high_value IS NOT DISTINCT FROM l.is_high_value
WHERE analyzer GROUP BY 1
