-- One row: paid channel users, churned ones and the rate.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')), snap AS (SELECT DISTINCT * FROM monthly_profiles WHERE month = DATE '2026-04-01'),
paid AS (SELECT DISTINCT p.user_id FROM pop p JOIN snap s ON s.user_id = p.user_id WHERE s.monthly_plan IS NOT NULL),
x AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE user_id IN (SELECT user_id FROM churn_details)) AS churned FROM paid)
SELECT total, churned, CASE WHEN total > 0 THEN ((churned * 2000 + total) // (2 * total)) / 10.0 END AS churn_pct FROM x
