-- Segment and email usage with and without the analysis assistant; always two rows.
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
