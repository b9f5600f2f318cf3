-- Sunday connection-week cohorts and members active exactly k weeks later.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
m AS (SELECT DISTINCT user_id, channel,
             (created_at AT TIME ZONE 'UTC')::DATE - CAST(dayofweek((created_at AT TIME ZONE 'UTC')::DATE) AS INTEGER) AS cohort_week
      FROM pop),
w AS (SELECT DISTINCT user_id, week FROM weekly_activity WHERE wau)
SELECT m.channel, m.cohort_week, count(DISTINCT m.user_id) AS cohort_size,
       count(DISTINCT CASE WHEN w.week = m.cohort_week + 0 THEN m.user_id END) AS week_0,
       count(DISTINCT CASE WHEN w.week = m.cohort_week + 7 THEN m.user_id END) AS week_1,
       count(DISTINCT CASE WHEN w.week = m.cohort_week + 14 THEN m.user_id END) AS week_2,
       count(DISTINCT CASE WHEN w.week = m.cohort_week + 28 THEN m.user_id END) AS week_4,
       count(DISTINCT CASE WHEN w.week = m.cohort_week + 56 THEN m.user_id END) AS week_8,
       count(DISTINCT CASE WHEN w.week = m.cohort_week + 84 THEN m.user_id END) AS week_12
FROM m LEFT JOIN w ON w.user_id = m.user_id
GROUP BY 1, 2
