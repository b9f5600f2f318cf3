-- All-time product attachment per tracked channel.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
u AS (SELECT DISTINCT user_id, channel FROM pop),
auto AS (SELECT DISTINCT user_id FROM journeys),
sms AS (SELECT DISTINCT user_id FROM sms_rollup WHERE metrics.message.outbound.delivered_message_count > 0),
tx AS (SELECT DISTINCT user_id FROM transactional_sends WHERE sent > 0),
chat AS (SELECT DISTINCT user_id FROM outreach_rollup WHERE is_chat_outreach AND delivery_metrics.total_messages_delivered > 0),
x AS (
  SELECT u.channel, count(*) AS total,
         count(auto.user_id) AS a, count(sms.user_id) AS s, count(tx.user_id) AS t, count(chat.user_id) AS c
  FROM u LEFT JOIN auto ON auto.user_id = u.user_id LEFT JOIN sms ON sms.user_id = u.user_id
         LEFT JOIN tx ON tx.user_id = u.user_id LEFT JOIN chat ON chat.user_id = u.user_id
  GROUP BY 1)
SELECT channel, total,
       ((a * 2000 + total) // (2 * total)) / 10.0 AS automation_pct,
       ((s * 2000 + total) // (2 * total)) / 10.0 AS sms_pct,
       ((t * 2000 + total) // (2 * total)) / 10.0 AS tx_email_pct,
       ((c * 2000 + total) // (2 * total)) / 10.0 AS chat_pct
FROM x
