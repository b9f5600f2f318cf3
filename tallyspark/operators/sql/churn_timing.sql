-- Disconnect timing buckets per channel over distinct disconnected units.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
u AS (SELECT DISTINCT user_id, channel, (created_at AT TIME ZONE 'UTC')::DATE AS c, (deleted_at AT TIME ZONE 'UTC')::DATE AS d
      FROM pop WHERE is_deleted)
SELECT channel, count(*) AS total_churned,
       count(*) FILTER (WHERE d - c <= 7) AS churned_week1,
       count(*) FILTER (WHERE d - c BETWEEN 8 AND 30) AS churned_month1,
       count(*) FILTER (WHERE d - c BETWEEN 31 AND 60) AS churned_month2,
       count(*) FILTER (WHERE d - c > 60) AS churned_after_60d,
       round(avg(d - c), 1) AS avg_days_to_churn
FROM u GROUP BY 1
