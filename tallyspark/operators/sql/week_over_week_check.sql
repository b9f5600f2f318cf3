-- Weekly tracked connections per lower-cased channel against the calendar week before.
WITH d AS (
  SELECT lower(name) AS channel,
         (created_at AT TIME ZONE 'UTC')::DATE - CAST(dayofweek((created_at AT TIME ZONE 'UTC')::DATE) AS INTEGER) AS week
  FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
w AS (SELECT channel, week, count(*) AS value FROM d GROUP BY 1, 2),
j AS (SELECT w.channel, w.week, w.value, coalesce(p.value, 0) AS previous
      FROM w LEFT JOIN w p ON p.channel = w.channel AND p.week + 7 = w.week)
SELECT channel, week, value, previous,
       CASE WHEN previous <> 0 THEN abs(value - previous) / abs(previous) END AS change,
       CASE WHEN previous <> 0 AND abs(value - previous) / abs(previous) > 0.5 THEN 'warn' ELSE 'pass' END AS status
FROM j
