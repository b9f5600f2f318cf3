-- Nested 30-day funnel from each user's first connect date in a channel.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
m AS (SELECT user_id, channel, min((created_at AT TIME ZONE 'UTC')::DATE) AS c FROM pop GROUP BY 1, 2),
f AS (
  SELECT m.channel, m.user_id,
         EXISTS (SELECT 1 FROM weekly_activity w WHERE w.user_id = m.user_id AND w.wau
                 AND w.week >= m.c - CAST(dayofweek(m.c) AS INTEGER) AND w.week <= m.c + 30) AS a,
         EXISTS (SELECT 1 FROM email_sends e WHERE e.user_id = m.user_id AND e.sends.delivered > 0
                 AND e.send_date >= m.c AND e.send_date <= m.c + 30) AS e,
         EXISTS (SELECT 1 FROM segment_actions s WHERE s.user_id = m.user_id AND s.action_type LIKE '%segment%'
                 AND s.action_date >= m.c AND s.action_date <= m.c + 30) AS s
  FROM m),
x AS (
  SELECT channel, count(*) AS connected, count(*) FILTER (WHERE a) AS active_30d,
         count(*) FILTER (WHERE a AND e) AS email_30d, count(*) FILTER (WHERE a AND e AND s) AS segment_30d
  FROM f GROUP BY 1)
SELECT channel, connected,
       active_30d, ((active_30d * 2000 + connected) // (2 * connected)) / 10.0 AS active_rate,
       email_30d, ((email_30d * 2000 + connected) // (2 * connected)) / 10.0 AS email_rate,
       segment_30d, ((segment_30d * 2000 + connected) // (2 * connected)) / 10.0 AS segment_rate
FROM x
