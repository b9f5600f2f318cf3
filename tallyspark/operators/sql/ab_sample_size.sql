-- Users per variant to detect a 10% relative lift from each free-account cohort's baseline conversion.
WITH pop AS (SELECT DISTINCT user_id FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
snap AS (SELECT DISTINCT user_id FROM monthly_profiles WHERE month = DATE '2026-04-01' AND analyzer_enabled),
conv AS (SELECT DISTINCT user_id FROM billing_orders WHERE new_conversion AND ordered_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'),
f AS (SELECT DISTINCT user_id FROM accounts WHERE primary_plan_type = 'free'),
c AS (SELECT CASE WHEN f.user_id IN (SELECT user_id FROM pop) THEN 'in_pop'
                  WHEN f.user_id IN (SELECT user_id FROM snap) THEN 'with_analyzer' ELSE 'other' END AS cohort,
             f.user_id IN (SELECT user_id FROM conv) AS converted FROM f),
b AS (SELECT cohort, avg(CASE WHEN converted THEN 1.0 ELSE 0.0 END) AS p FROM c GROUP BY 1)
SELECT cohort, p AS baseline_rate,
       CASE WHEN p > 0 AND p < 1 THEN ceil(2 * p * (1 - p) * (1.959963985 + 0.841621234) ^ 2 / (p * 0.1) ^ 2)::BIGINT END AS required_per_variant
FROM b
