-- Daily connections and signups per raw tracked channel name and UTC day.
SELECT name AS channel, (created_at AT TIME ZONE 'UTC')::DATE AS day,
       count(*) AS connections, count(user_created_at) AS new_signups
FROM integrations
WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')
GROUP BY 1, 2
