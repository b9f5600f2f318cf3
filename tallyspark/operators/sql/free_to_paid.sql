-- Conversion since start of free accounts by first-match cohort.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')), snap AS (SELECT DISTINCT * FROM monthly_profiles WHERE month = DATE '2026-04-01'),
free AS (SELECT DISTINCT user_id FROM accounts WHERE primary_plan_type = 'free'),
conv AS (SELECT DISTINCT user_id FROM billing_orders WHERE new_conversion AND ordered_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'),
c AS (
  SELECT f.user_id,
         CASE WHEN f.user_id IN (SELECT user_id FROM pop) THEN 'in_pop'
              WHEN f.user_id IN (SELECT user_id FROM snap WHERE analyzer_enabled) THEN 'with_analyzer'
              ELSE 'other' END AS cohort
  FROM free f),
x AS (SELECT cohort, count(*) AS free_users, count(conv.user_id) AS converted
      FROM c LEFT JOIN conv ON conv.user_id = c.user_id GROUP BY 1)
SELECT cohort, free_users, converted, ((converted * 20000 + free_users) // (2 * free_users)) / 100.0 AS conversion_rate FROM x
