-- Automations by status and steps, with the outcomes of their distinct owners.
WITH j AS (
  SELECT status, user_id, CASE WHEN step_count IS NULL THEN 'unknown' WHEN step_count <= 5 THEN '1-5' WHEN step_count <= 10 THEN '6-10'
         WHEN step_count <= 20 THEN '11-20' ELSE '21+' END AS step_band,
         user_id IN (SELECT user_id FROM weekly_activity WHERE week = DATE '2026-04-12' AND wau) AS active,
         user_id IN (SELECT user_id FROM billing_orders WHERE new_conversion AND ordered_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00') AS converted
  FROM journeys
), n AS (
  SELECT status, step_band, count(*) AS automations, count(DISTINCT user_id) AS owners,
         count(DISTINCT user_id) FILTER (active) AS a, count(DISTINCT user_id) FILTER (converted) AS c
  FROM j GROUP BY ALL
)
SELECT status, step_band, automations, owners,
       CASE WHEN owners > 0 THEN (2000 * a + owners) // (2 * owners) / 10.0 END AS active_pct,
       CASE WHEN owners > 0 THEN (2000 * c + owners) // (2 * owners) / 10.0 END AS converted_pct
FROM n
