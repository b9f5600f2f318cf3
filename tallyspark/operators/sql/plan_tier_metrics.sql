-- Usage shares per channel and snapshot plan (missing plan is free).
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')), snap AS (SELECT DISTINCT * FROM monthly_profiles WHERE month = DATE '2026-04-01'), act AS (SELECT DISTINCT user_id FROM weekly_activity WHERE week = DATE '2026-04-12' AND wau),
u AS (SELECT DISTINCT user_id, channel FROM pop),
seg AS (SELECT DISTINCT user_id FROM segment_actions WHERE action_date >= DATE '2025-12-01' AND action_type LIKE '%segment%'),
auto AS (SELECT DISTINCT user_id FROM journeys),
sms AS (SELECT DISTINCT user_id FROM sms_rollup WHERE metrics.message.outbound.delivered_message_count > 0),
em AS (SELECT DISTINCT user_id FROM email_sends WHERE send_date >= DATE '2025-12-01' AND sends.delivered > 0),
x AS (
  SELECT u.channel, coalesce(s.monthly_plan, 'free') AS plan, count(*) AS users,
         count(act.user_id) AS w, count(seg.user_id) AS g, count(auto.user_id) AS a, count(sms.user_id) AS m, count(em.user_id) AS e
  FROM u LEFT JOIN snap s ON s.user_id = u.user_id LEFT JOIN act ON act.user_id = u.user_id
       LEFT JOIN seg ON seg.user_id = u.user_id LEFT JOIN auto ON auto.user_id = u.user_id
       LEFT JOIN sms ON sms.user_id = u.user_id LEFT JOIN em ON em.user_id = u.user_id
  GROUP BY 1, 2)
SELECT channel, plan, users,
       ((w * 2000 + users) // (2 * users)) / 10.0 AS wau_pct,
       ((g * 2000 + users) // (2 * users)) / 10.0 AS segment_pct,
       ((a * 2000 + users) // (2 * users)) / 10.0 AS automation_pct,
       ((m * 2000 + users) // (2 * users)) / 10.0 AS sms_pct,
       ((e * 2000 + users) // (2 * users)) / 10.0 AS email_pct
FROM x
