-- Per raw tracked channel name and type: users, connections, signups, states, span.
SELECT name, type,
       count(DISTINCT user_id) AS unique_users,
       count(*) AS total_connections,
       count(user_created_at) AS new_signups,
       ((count(user_created_at) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS signup_rate_pct,
       count(*) FILTER (WHERE is_deleted = false) AS active,
       count(*) FILTER (WHERE is_deleted = true) AS churned,
       min(created_at) AS first_connection,
       max(created_at) AS last_connection,
       date_diff('day', (min(created_at) AT TIME ZONE 'UTC')::DATE, DATE '2026-04-15') AS days_since_launch
FROM integrations
WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')
GROUP BY name, type
