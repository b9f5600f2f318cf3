-- Row count of the channel summary and the NULL share of daily connection channels.
WITH cs AS (SELECT DISTINCT name, type FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
dc AS (SELECT name AS channel, (created_at AT TIME ZONE 'UTC')::DATE AS day FROM integrations
       WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen') GROUP BY 1, 2),
a AS (SELECT CAST(count(*) AS DOUBLE) AS observed FROM cs),
b AS (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE channel IS NULL) / count(*) END AS observed FROM dc)
SELECT 'channel_summary_rows' AS name, CASE WHEN observed >= 2 THEN 'pass' ELSE 'warn' END AS status, observed, 2.0::DOUBLE AS threshold FROM a
UNION ALL
SELECT 'daily_connections_nulls', CASE WHEN observed <= 0.05 THEN 'pass' ELSE 'warn' END, observed, 0.05::DOUBLE FROM b
