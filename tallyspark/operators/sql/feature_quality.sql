-- Completeness and variability of each conversion feature (numeric: std over |mean|; text: distinct ratio rule).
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
txt AS (
  SELECT 'plan' AS feature, plan AS v FROM f
  UNION ALL SELECT 'country', country FROM f
  UNION ALL SELECT 'seg_actions', CAST(seg_actions AS VARCHAR) FROM f
  UNION ALL SELECT 'delivered', CAST(delivered AS VARCHAR) FROM f
  UNION ALL SELECT 'journeys', CAST(journeys AS VARCHAR) FROM f),
c AS (
  SELECT feature, v, v IS NULL OR regexp_full_match(v, '\s*') AS blank,
         CASE WHEN regexp_full_match(v, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(v) AS DOUBLE) END AS x
  FROM txt),
g AS (
  SELECT feature, count(*) AS n, count(*) FILTER (WHERE blank) AS nulls,
         count(DISTINCT CASE WHEN NOT blank THEN v END) AS u,
         count(x) AS parsed, count(*) FILTER (WHERE NOT blank) AS nb, avg(x) AS m,
         CASE WHEN count(x) >= 2 THEN stddev_samp(x) ELSE 0 END AS sd
  FROM c GROUP BY 1),
r AS (
  SELECT *, parsed > 0.8 * nb AND parsed > 0 AS numeric, u / nullif(n - nulls, 0) AS ratio FROM g)
SELECT feature, CASE WHEN numeric THEN 'numeric' ELSE 'categorical' END AS data_type,
       round(nulls / n, 4) AS null_rate, u AS unique_values, round(1 - nulls / n, 4) AS completeness,
       round(least(1, CASE WHEN numeric THEN CASE WHEN m = 0 THEN sd ELSE least(1, sd / abs(m)) END
                           WHEN n - nulls = 0 THEN 0
                           WHEN (ratio > 0.95 AND n - nulls > 50) OR ratio < 0.01 THEN 0.1
                           ELSE least(1, 5 * ratio) END), 4) AS variability
FROM r
