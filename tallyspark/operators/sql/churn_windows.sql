-- Disconnect timing buckets as shares of each channel's disconnects.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
u AS (SELECT DISTINCT user_id, channel, (created_at AT TIME ZONE 'UTC')::DATE AS c, (deleted_at AT TIME ZONE 'UTC')::DATE AS d
      FROM pop WHERE is_deleted),
t AS (
  SELECT channel, count(*) AS total_churned,
         count(*) FILTER (WHERE d - c <= 7) AS w1, count(*) FILTER (WHERE d - c BETWEEN 8 AND 30) AS m1,
         count(*) FILTER (WHERE d - c BETWEEN 31 AND 60) AS m2, count(*) FILTER (WHERE d - c > 60) AS a60,
         round(avg(d - c), 1) AS avg_days
  FROM u GROUP BY 1)
SELECT channel, total_churned,
       ((w1 * 2000 + total_churned) // (2 * total_churned)) / 10.0 AS week1_pct,
       ((m1 * 2000 + total_churned) // (2 * total_churned)) / 10.0 AS month1_pct,
       ((m2 * 2000 + total_churned) // (2 * total_churned)) / 10.0 AS month2_pct,
       ((a60 * 2000 + total_churned) // (2 * total_churned)) / 10.0 AS after_60d_pct,
       coalesce(avg_days, 0.0) AS avg_days
FROM t WHERE total_churned > 0
