-- Entropy in bits of each binned numeric feature, the binned target, and plan and country as text.
WITH seg AS (SELECT user_id, sum(all_action_count) AS s FROM segment_actions WHERE action_date >= DATE '2025-12-01' GROUP BY 1),
em AS (SELECT user_id, sum(sends.delivered) AS d FROM email_sends WHERE send_date >= DATE '2025-12-01' GROUP BY 1),
jr AS (SELECT user_id, count(*) AS j FROM journeys GROUP BY 1),
snap AS (SELECT DISTINCT user_id, country FROM monthly_profiles WHERE month = DATE '2026-04-01'),
conv AS (SELECT DISTINCT user_id FROM billing_orders WHERE new_conversion AND ordered_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'),
f AS (
  SELECT a.user_id, a.primary_plan_type AS plan, coalesce(seg.s, 0) AS seg_actions, coalesce(em.d, 0) AS delivered,
         coalesce(jr.j, 0) AS journeys, snap.country, CASE WHEN conv.user_id IS NOT NULL THEN 1 ELSE 0 END AS target
  FROM (SELECT DISTINCT user_id, primary_plan_type FROM accounts) a
  LEFT JOIN seg ON seg.user_id = a.user_id LEFT JOIN em ON em.user_id = a.user_id LEFT JOIN jr ON jr.user_id = a.user_id
  LEFT JOIN snap ON snap.user_id = a.user_id LEFT JOIN conv ON conv.user_id = a.user_id),
long AS (
  SELECT user_id, 'seg_actions' AS feature, CAST(seg_actions AS DOUBLE) AS x, target FROM f
  UNION ALL SELECT user_id, 'delivered', CAST(delivered AS DOUBLE), target FROM f
  UNION ALL SELECT user_id, 'journeys', CAST(journeys AS DOUBLE), target FROM f),
t AS (SELECT user_id, 'target' AS feature, CAST(target AS DOUBLE) AS x FROM f),
nums AS (SELECT user_id, feature, x FROM long UNION ALL SELECT * FROM t),
e AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM nums GROUP BY 1),
v AS (
  SELECT nums.feature, CASE WHEN x IS NULL THEN 'NA' WHEN hi = lo THEN 'bin_0'
                            ELSE 'bin_' || CAST(least(floor((x - lo) / ((hi - lo) / 10)), 9) AS BIGINT) END AS value
  FROM nums JOIN e USING (feature)
  UNION ALL SELECT 'plan', plan FROM f
  UNION ALL SELECT 'country', country FROM f),
c AS (SELECT feature, value, count(*) AS n FROM v GROUP BY ALL),
p AS (SELECT feature, n / sum(n) OVER (PARTITION BY feature) AS p FROM c)
SELECT feature AS column_name, round(-sum(p * log2(p)), 4) AS entropy FROM p GROUP BY 1
