-- Per channel: users who disconnected, returned after their first disconnect, and the middle-rank days to return.
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
off AS (SELECT user_id, channel, min(deleted_at) AS d FROM pop WHERE is_deleted AND deleted_at IS NOT NULL GROUP BY 1, 2),
back AS (SELECT off.user_id, off.channel, min(pop.created_at) AS r
         FROM off JOIN pop ON pop.user_id = off.user_id AND pop.channel = off.channel AND pop.created_at > off.d GROUP BY 1, 2),
u AS (SELECT off.channel, back.r, (back.r AT TIME ZONE 'UTC')::DATE - (off.d AT TIME ZONE 'UTC')::DATE AS days
      FROM off LEFT JOIN back ON back.user_id = off.user_id AND back.channel = off.channel),
ranked AS (SELECT channel, days, row_number() OVER (PARTITION BY channel ORDER BY days) AS rn,
                  count(days) OVER (PARTITION BY channel) AS n FROM u WHERE days IS NOT NULL),
agg AS (SELECT channel, count(*) AS disconnected_users, count(r) AS returned_users FROM u GROUP BY 1)
SELECT agg.channel, disconnected_users, returned_users,
       ((returned_users * 2000 + disconnected_users) // (2 * disconnected_users)) / 10.0 AS return_rate,
       (SELECT days FROM ranked WHERE ranked.channel = agg.channel AND rn = (n + 1) // 2)::BIGINT AS median_days_to_return
FROM agg
