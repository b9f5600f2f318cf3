-- Weekly-active share by number of products used.
WITH usage AS (
  SELECT user_id, 'segments' AS product FROM segment_actions WHERE contains(action_type, 'segment') AND action_date >= DATE '2025-12-01'
  UNION SELECT user_id, 'campaigns' FROM email_sends WHERE sends.delivered > 0 AND send_date >= DATE '2025-12-01'
  UNION SELECT user_id, 'texting' FROM sms_rollup WHERE metrics.message.outbound.delivered_message_count > 0
  UNION SELECT user_id, 'journeys' FROM journeys),
depth AS (
  SELECT connected.user_id, count(usage.product)::INTEGER AS product_count
  FROM (SELECT DISTINCT user_id FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')) connected
  LEFT JOIN usage USING (user_id)
  GROUP BY connected.user_id),
counted AS (
  SELECT product_count, count(*) AS users,
         count(*) FILTER (WHERE user_id IN (SELECT user_id FROM weekly_activity WHERE wau AND week = DATE '2026-04-12')) AS wau_users
  FROM depth GROUP BY product_count)
SELECT *, ((wau_users * 2000 + users) // (2 * users)) / 10.0 AS wau_pct FROM counted
