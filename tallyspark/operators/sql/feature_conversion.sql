-- Conversion with and without each product feature among free channel users.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
u AS (SELECT DISTINCT p.user_id FROM pop p JOIN accounts a ON a.user_id = p.user_id WHERE a.primary_plan_type = 'free'),
conv AS (SELECT DISTINCT user_id FROM billing_orders WHERE new_conversion AND ordered_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'),
feat AS (
  SELECT 'segment_creation' AS feature, user_id FROM segment_actions WHERE action_date >= DATE '2025-12-01' AND action_type LIKE '%segment%'
  UNION SELECT 'email_send', user_id FROM email_sends WHERE send_date >= DATE '2025-12-01' AND sends.delivered > 0
  UNION SELECT 'automation', user_id FROM journeys WHERE user_id IS NOT NULL
  UNION SELECT 'sms', user_id FROM sms_rollup WHERE metrics.message.outbound.delivered_message_count > 0),
names AS (SELECT * FROM (VALUES ('segment_creation'), ('email_send'), ('automation'), ('sms')) t(feature)),
g AS (
  SELECT names.feature, (feat.user_id IS NOT NULL) AS has, count(*) AS n, count(conv.user_id) AS c
  FROM names CROSS JOIN u LEFT JOIN feat ON feat.feature = names.feature AND feat.user_id = u.user_id
       LEFT JOIN conv ON conv.user_id = u.user_id
  GROUP BY 1, 2)
SELECT names.feature,
       coalesce(w.n, 0) AS users_with_feature, coalesce(w.c, 0) AS converted_with_feature,
       CASE WHEN w.n > 0 THEN ((w.c * 2000 + w.n) // (2 * w.n)) / 10.0 END AS conversion_rate_with,
       CASE WHEN wo.n > 0 THEN ((wo.c * 2000 + wo.n) // (2 * wo.n)) / 10.0 END AS conversion_rate_without
FROM names LEFT JOIN g w ON w.feature = names.feature AND w.has LEFT JOIN g wo ON wo.feature = names.feature AND NOT wo.has
