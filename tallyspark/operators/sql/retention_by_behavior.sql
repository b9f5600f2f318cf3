-- Churn and disconnect rates of paid channel users by recent segment activity.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')), snap AS (SELECT DISTINCT * FROM monthly_profiles WHERE month = DATE '2026-04-01'),
paid AS (SELECT DISTINCT p.user_id FROM pop p JOIN snap s ON s.user_id = p.user_id WHERE s.monthly_plan IS NOT NULL),
recent AS (SELECT DISTINCT user_id FROM segment_actions WHERE action_date >= DATE '2026-01-01' AND action_type LIKE '%segment%'),
churn AS (SELECT DISTINCT user_id FROM churn_details),
disc AS (SELECT DISTINCT user_id FROM pop WHERE is_deleted),
x AS (
  SELECT CASE WHEN r.user_id IS NOT NULL THEN 'segment_creators' ELSE 'no_segment_activity' END AS behavior,
         count(*) AS users, count(c.user_id) AS ch, count(d.user_id) AS di
  FROM paid LEFT JOIN recent r ON r.user_id = paid.user_id LEFT JOIN churn c ON c.user_id = paid.user_id
       LEFT JOIN disc d ON d.user_id = paid.user_id
  GROUP BY 1)
SELECT behavior, users, ((ch * 2000 + users) // (2 * users)) / 10.0 AS churn_pct,
       ((di * 2000 + users) // (2 * users)) / 10.0 AS disconnect_pct
FROM x
