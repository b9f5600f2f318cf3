-- Weekly cohort retention as percentages of cohort size.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
m AS (SELECT DISTINCT user_id, channel,
             (created_at AT TIME ZONE 'UTC')::DATE - CAST(dayofweek((created_at AT TIME ZONE 'UTC')::DATE) AS INTEGER) AS cohort_week
      FROM pop),
w AS (SELECT DISTINCT user_id, week FROM weekly_activity WHERE wau),
r AS (
  SELECT m.channel, m.cohort_week, count(DISTINCT m.user_id) AS n,
         count(DISTINCT CASE WHEN w.week = m.cohort_week THEN m.user_id END) AS k0,
         count(DISTINCT CASE WHEN w.week = m.cohort_week + 7 THEN m.user_id END) AS k1,
         count(DISTINCT CASE WHEN w.week = m.cohort_week + 14 THEN m.user_id END) AS k2,
         count(DISTINCT CASE WHEN w.week = m.cohort_week + 28 THEN m.user_id END) AS k4,
         count(DISTINCT CASE WHEN w.week = m.cohort_week + 56 THEN m.user_id END) AS k8,
         count(DISTINCT CASE WHEN w.week = m.cohort_week + 84 THEN m.user_id END) AS k12
  FROM m LEFT JOIN w ON w.user_id = m.user_id GROUP BY 1, 2)
SELECT channel, cohort_week, n AS cohort_size,
       ((k0 * 2000 + n) // (2 * n)) / 10.0 AS week_0_pct, ((k1 * 2000 + n) // (2 * n)) / 10.0 AS week_1_pct,
       ((k2 * 2000 + n) // (2 * n)) / 10.0 AS week_2_pct, ((k4 * 2000 + n) // (2 * n)) / 10.0 AS week_4_pct,
       ((k8 * 2000 + n) // (2 * n)) / 10.0 AS week_8_pct, ((k12 * 2000 + n) // (2 * n)) / 10.0 AS week_12_pct
FROM r WHERE n > 0
