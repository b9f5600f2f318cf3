-- Standard-to-premium upgrades of assistant users by prior segment activity.
WITH base AS (SELECT DISTINCT user_id FROM monthly_profiles
              WHERE month = DATE '2026-01-01' AND monthly_plan = 'standard' AND analyzer_enabled),
seg AS (SELECT DISTINCT user_id FROM segment_actions
        WHERE action_date >= DATE '2025-10-01' AND action_date < DATE '2026-01-01' AND action_type LIKE '%segment%'),
up AS (SELECT DISTINCT user_id FROM monthly_profiles WHERE month = DATE '2026-04-01' AND monthly_plan = 'premium'),
x AS (
  SELECT CASE WHEN seg.user_id IS NOT NULL THEN 'active_segmenters' ELSE 'non_segmenters' END AS cohort,
         count(*) AS total, count(up.user_id) AS upgraded_premium
  FROM base LEFT JOIN seg ON seg.user_id = base.user_id LEFT JOIN up ON up.user_id = base.user_id
  GROUP BY 1)
SELECT cohort, total, upgraded_premium, ((upgraded_premium * 200000 + total) // (2 * total)) / 1000.0 AS upgrade_rate FROM x
