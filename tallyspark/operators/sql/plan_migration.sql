-- Month-over-month moves between snapshot plans (NULL is free) of tracked channel users.
WITH pop AS (SELECT DISTINCT user_id, lower(name) AS channel FROM integrations
             WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
s AS (SELECT DISTINCT user_id, month, coalesce(monthly_plan, 'free') AS plan FROM monthly_profiles),
mv AS (SELECT a.user_id, a.month, a.plan AS from_plan, b.plan AS to_plan
       FROM s a JOIN s b ON b.user_id = a.user_id AND b.month = a.month + INTERVAL 1 MONTH),
c AS (SELECT pop.channel, mv.month::DATE AS month, from_plan, to_plan, count(*) AS users
      FROM pop JOIN mv ON mv.user_id = pop.user_id GROUP BY 1, 2, 3, 4)
SELECT channel, month, from_plan, to_plan, users,
       ((users * 2000 + sum(users) OVER (PARTITION BY channel, month, from_plan))
        // (2 * sum(users) OVER (PARTITION BY channel, month, from_plan))) / 10.0 AS pct_of_from
FROM c
