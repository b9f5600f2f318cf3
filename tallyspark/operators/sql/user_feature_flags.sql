-- One row per connected user and channel with every shared flag.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')), snap AS (SELECT DISTINCT * FROM monthly_profiles WHERE month = DATE '2026-04-01'), act AS (SELECT DISTINCT user_id FROM weekly_activity WHERE week = DATE '2026-04-12' AND wau),
u AS (SELECT DISTINCT user_id, channel FROM pop)
SELECT u.user_id, u.channel, coalesce(s.monthly_plan, 'free') AS plan,
       coalesce(s.analyzer_enabled, false) AS analyzer,
       coalesce(s.email_inline, false) AS eligible,
       u.user_id IN (SELECT user_id FROM act) AS active,
       u.user_id IN (SELECT user_id FROM segment_actions WHERE action_date >= DATE '2025-12-01' AND action_type LIKE '%segment%') AS segment,
       u.user_id IN (SELECT user_id FROM email_sends WHERE send_date >= DATE '2025-12-01' AND sends.delivered > 0) AS email,
       u.user_id IN (SELECT user_id FROM journeys WHERE user_id IS NOT NULL) AS automation,
       u.user_id IN (SELECT user_id FROM sms_rollup WHERE metrics.message.outbound.delivered_message_count > 0) AS sms,
       u.user_id IN (SELECT user_id FROM transactional_sends WHERE sent > 0) AS tx_email,
       u.user_id IN (SELECT user_id FROM outreach_rollup WHERE is_chat_outreach AND delivery_metrics.total_messages_delivered > 0) AS chat,
       u.user_id IN (SELECT user_id FROM billing_orders WHERE new_conversion AND ordered_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00') AS converted,
       u.user_id IN (SELECT user_id FROM churn_details) AS churned,
       u.user_id IN (SELECT user_id FROM pop WHERE is_deleted) AS disconnected
FROM u LEFT JOIN snap s ON s.user_id = u.user_id
