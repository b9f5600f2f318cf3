-- Cohort comparisons of the weekly report: lifts, disconnect reduction, upgrade multiplier and free-to-paid difference.
WITH tl AS (
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')), snap AS (SELECT DISTINCT * FROM monthly_profiles WHERE month = DATE '2026-04-01'),
u AS (SELECT DISTINCT user_id FROM pop),
seg AS (SELECT user_id, sum(all_action_count) AS n FROM segment_actions
        WHERE action_date >= DATE '2025-12-01' AND action_type LIKE '%segment%' GROUP BY 1),
em AS (SELECT user_id, sum(sends.delivered) AS n FROM email_sends WHERE send_date >= DATE '2025-12-01' GROUP BY 1),
c AS (
  SELECT CASE WHEN s.analyzer_enabled THEN 'with_analyzer' ELSE 'without_analyzer' END AS cohort,
         u.user_id, seg.user_id AS seg_user, seg.n AS seg_n, em.user_id AS em_user, em.n AS em_n
  FROM u LEFT JOIN snap s ON s.user_id = u.user_id LEFT JOIN seg ON seg.user_id = u.user_id
         LEFT JOIN em ON em.user_id = u.user_id),
k AS (SELECT * FROM (VALUES ('with_analyzer'), ('without_analyzer')) t(cohort)),
x AS (
  SELECT k.cohort, count(c.user_id) AS users, count(c.seg_user) AS su, count(c.em_user) AS eu,
         avg(c.seg_n) AS aseg, avg(c.em_n) AS aem
  FROM k LEFT JOIN c ON c.cohort = k.cohort GROUP BY 1)
SELECT cohort, users,
       CASE WHEN users > 0 THEN ((su * 2000 + users) // (2 * users)) / 10.0 END AS segment_pct,
       CASE WHEN users > 0 THEN ((eu * 2000 + users) // (2 * users)) / 10.0 END AS email_pct,
       round(aseg, 1) AS avg_seg_actions, round(aem, 0) AS avg_emails
FROM x
),
rb AS (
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
),
ur AS (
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
),
fp AS (
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')), snap AS (SELECT DISTINCT * FROM monthly_profiles WHERE month = DATE '2026-04-01'),
free AS (SELECT DISTINCT user_id FROM accounts WHERE primary_plan_type = 'free'),
conv AS (SELECT DISTINCT user_id FROM billing_orders WHERE new_conversion AND ordered_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'),
c AS (
  SELECT f.user_id,
         CASE WHEN f.user_id IN (SELECT user_id FROM pop) THEN 'in_pop'
              WHEN f.user_id IN (SELECT user_id FROM snap WHERE analyzer_enabled) THEN 'with_analyzer'
              ELSE 'other' END AS cohort
  FROM free f),
x AS (SELECT cohort, count(*) AS free_users, count(conv.user_id) AS converted
      FROM c LEFT JOIN conv ON conv.user_id = c.user_id GROUP BY 1)
SELECT cohort, free_users, converted, ((converted * 20000 + free_users) // (2 * free_users)) / 100.0 AS conversion_rate FROM x
),
v AS (
  SELECT coalesce(max(segment_pct) FILTER (WHERE cohort = 'with_analyzer'), 0) AS sa,
         coalesce(max(segment_pct) FILTER (WHERE cohort = 'without_analyzer'), 0) AS sb,
         coalesce(max(email_pct) FILTER (WHERE cohort = 'with_analyzer'), 0) AS ea,
         coalesce(max(email_pct) FILTER (WHERE cohort = 'without_analyzer'), 0) AS eb FROM tl),
w AS (SELECT coalesce(max(disconnect_pct) FILTER (WHERE behavior = 'no_segment_activity'), 0) AS da,
             coalesce(max(disconnect_pct) FILTER (WHERE behavior = 'segment_creators'), 0) AS db FROM rb),
x AS (SELECT coalesce(max(upgrade_rate) FILTER (WHERE cohort = 'active_segmenters'), 0) AS ua,
             coalesce(max(upgrade_rate) FILTER (WHERE cohort = 'non_segmenters'), 0) AS ub FROM ur),
y AS (SELECT coalesce(max(conversion_rate) FILTER (WHERE cohort = 'with_analyzer'), 0) AS fa,
             coalesce(max(conversion_rate) FILTER (WHERE cohort = 'in_pop'), 0) AS fb FROM fp),
cc AS (
  SELECT 'segment_lift' AS comparison, sa::DOUBLE AS a, sb::DOUBLE AS b, round(CASE WHEN sb = 0 THEN 0 ELSE sa / sb END, 1) AS result FROM v
  UNION ALL SELECT 'email_lift', ea, eb, round(CASE WHEN eb = 0 THEN 0 ELSE ea / eb END, 1) FROM v
  UNION ALL SELECT 'disconnect_reduction', da, db, round(CASE WHEN da = 0 THEN 0 ELSE 100 * (da - db) / da END, 1) FROM w
  UNION ALL SELECT 'upgrade_multiplier', ua, ub, round(CASE WHEN ub = 0 THEN 0 ELSE ua / ub END, 1) FROM x
  UNION ALL SELECT 'free_to_paid', fa, fb, round(fa - fb, 1) FROM y)
SELECT * FROM cc
