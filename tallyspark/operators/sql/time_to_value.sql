-- Median days from connecting to the first delivered email and first segment action
-- (the value at rank ceil(n/2), which any 1%-accurate quantile sketch may return).
WITH pop AS (SELECT *, lower(name) AS channel FROM integrations WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
u AS (SELECT DISTINCT user_id, channel, (created_at AT TIME ZONE 'UTC')::DATE AS d FROM pop),
fe AS (SELECT user_id, min(send_date) AS d FROM email_sends WHERE send_date >= DATE '2025-12-01' AND sends.delivered > 0 GROUP BY 1),
fs AS (SELECT user_id, min(action_date) AS d FROM segment_actions WHERE action_date >= DATE '2025-12-01' AND action_type LIKE '%segment%' GROUP BY 1),
k AS (
  SELECT u.channel,
         CASE WHEN fe.d - u.d >= 0 THEN fe.d - u.d END AS ed,
         CASE WHEN fs.d - u.d >= 0 THEN fs.d - u.d END AS sd
  FROM u LEFT JOIN fe ON fe.user_id = u.user_id LEFT JOIN fs ON fs.user_id = u.user_id),
k2 AS (SELECT * FROM k WHERE ed IS NOT NULL OR sd IS NOT NULL),
er AS (SELECT channel, ed, row_number() OVER (PARTITION BY channel ORDER BY ed) AS r,
              count(*) OVER (PARTITION BY channel) AS n FROM k2 WHERE ed IS NOT NULL),
sr AS (SELECT channel, sd, row_number() OVER (PARTITION BY channel ORDER BY sd) AS r,
              count(*) OVER (PARTITION BY channel) AS n FROM k2 WHERE sd IS NOT NULL),
ch AS (SELECT DISTINCT channel FROM k2)
SELECT ch.channel,
       (SELECT ed FROM er WHERE er.channel = ch.channel AND er.r = (er.n + 1) // 2)::BIGINT AS median_days_to_first_email,
       (SELECT sd FROM sr WHERE sr.channel = ch.channel AND sr.r = (sr.n + 1) // 2)::BIGINT AS median_days_to_first_segment
FROM ch
