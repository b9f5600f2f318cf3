-- Independent 30-day activation stages per channel.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
conn AS (SELECT DISTINCT user_id, channel, (created_at AT TIME ZONE 'UTC')::DATE AS d FROM pop),
wau AS (SELECT DISTINCT user_id FROM weekly_activity WHERE wau AND week >= DATE '2025-12-01'),
fe AS (SELECT user_id, min(send_date) AS d FROM email_sends WHERE send_date >= DATE '2025-12-01' AND sends.delivered > 0 GROUP BY 1),
fs AS (SELECT user_id, min(action_date) AS d FROM segment_actions WHERE action_date >= DATE '2025-12-01' AND action_type LIKE '%segment%' GROUP BY 1),
auto AS (SELECT DISTINCT user_id FROM journeys),
x AS (
  SELECT conn.channel, count(DISTINCT conn.user_id) AS connected,
         count(DISTINCT wau.user_id) AS became_wau,
         count(DISTINCT CASE WHEN fe.d <= conn.d + 30 THEN conn.user_id END) AS sent_email_30d,
         count(DISTINCT CASE WHEN fs.d <= conn.d + 30 THEN conn.user_id END) AS created_segment_30d,
         count(DISTINCT auto.user_id) AS has_automation
  FROM conn LEFT JOIN wau ON wau.user_id = conn.user_id LEFT JOIN fe ON fe.user_id = conn.user_id
       LEFT JOIN fs ON fs.user_id = conn.user_id LEFT JOIN auto ON auto.user_id = conn.user_id
  GROUP BY 1)
SELECT channel, connected,
       became_wau, ((became_wau * 2000 + connected) // (2 * connected)) / 10.0 AS wau_rate,
       sent_email_30d, ((sent_email_30d * 2000 + connected) // (2 * connected)) / 10.0 AS email_30d_rate,
       created_segment_30d, ((created_segment_30d * 2000 + connected) // (2 * connected)) / 10.0 AS segment_30d_rate,
       has_automation, ((has_automation * 2000 + connected) // (2 * connected)) / 10.0 AS automation_rate
FROM x
