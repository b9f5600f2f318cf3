-- Every product's measures per account and day.
WITH d AS (
  SELECT user_id, action_date AS day, 's' AS k, coalesce(all_action_count, 0) AS n FROM (SELECT DISTINCT * FROM segment_actions) WHERE action_type LIKE '%segment%'
  UNION ALL SELECT user_id, action_date, 'o', all_action_count FROM (SELECT DISTINCT * FROM segment_actions) WHERE action_type NOT LIKE '%segment%' OR action_type IS NULL
  UNION ALL SELECT user_id, send_date, 'e', e.sends.delivered FROM (SELECT DISTINCT * FROM email_sends) e
  UNION ALL SELECT user_id, day, 'm', metrics.message.outbound.delivered_message_count FROM (SELECT DISTINCT * FROM sms_rollup)
  UNION ALL SELECT user_id, day, 't', sent FROM (SELECT DISTINCT * FROM transactional_sends)
  UNION ALL SELECT user_id, day, 'c', CASE WHEN is_chat_outreach THEN delivery_metrics.total_messages_delivered END FROM (SELECT DISTINCT * FROM outreach_rollup)
  UNION ALL SELECT user_id, CAST(created_at AS DATE), 'j', 1 FROM (SELECT DISTINCT * FROM journeys)
  UNION ALL SELECT user_id, CAST(created_at AS DATE), 'i', 1 FROM (SELECT DISTINCT * FROM integrations)
  UNION ALL SELECT user_id, CAST(ordered_at AS DATE), 'b', 1 FROM billing_orders
  UNION ALL SELECT user_id, CAST(ordered_at AS DATE), 'r', amount FROM billing_orders
)
SELECT user_id, day, coalesce(sum(n) FILTER (k = 's'), 0) AS segment_actions, coalesce(sum(n) FILTER (k = 'o'), 0) AS other_actions,
       coalesce(sum(n) FILTER (k = 'e'), 0) AS emails_delivered, coalesce(sum(n) FILTER (k = 'm'), 0) AS sms_delivered,
       coalesce(sum(n) FILTER (k = 't'), 0) AS transactional_sent, coalesce(sum(n) FILTER (k = 'c'), 0) AS chat_delivered,
       coalesce(sum(n) FILTER (k = 'j'), 0) AS automations, coalesce(sum(n) FILTER (k = 'i'), 0) AS connections,
       coalesce(sum(n) FILTER (k = 'b'), 0) AS orders, coalesce(sum(n) FILTER (k = 'r'), 0) AS revenue
FROM d WHERE user_id IS NOT NULL GROUP BY 1, 2
