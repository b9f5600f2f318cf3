-- Each paying account's month with what was known at its start, looked up row by row.
WITH p AS (SELECT DISTINCT user_id, month, monthly_plan AS plan FROM monthly_profiles WHERE monthly_plan IS NOT NULL),
w AS (SELECT p.user_id, p.month, sum(active_days) AS n FROM p JOIN weekly_activity a ON a.user_id = p.user_id
      AND a.week >= p.month - 28 AND a.week + 6 < p.month GROUP BY ALL),
s AS (SELECT p.user_id, p.month, sum(all_action_count) AS n FROM p JOIN (SELECT DISTINCT * FROM segment_actions) a ON a.user_id = p.user_id
      AND action_date >= p.month - 28 AND action_date < p.month AND loaded_at < p.month AND action_type LIKE '%segment%' GROUP BY ALL),
e AS (SELECT p.user_id, p.month, sum(a.sends.delivered) AS n FROM p JOIN (SELECT DISTINCT * FROM email_sends) a ON a.user_id = p.user_id
      AND send_date >= p.month - 28 AND send_date < p.month AND loaded_at < p.month GROUP BY ALL),
c AS (SELECT p.user_id, p.month, count(*) FILTER (churned_at < p.month) AS n,
             count(*) FILTER (churned_at >= p.month AND churned_at < p.month + INTERVAL 1 MONTH) AS now
      FROM p JOIN (SELECT DISTINCT * FROM churn_details) d USING (user_id) GROUP BY ALL)
SELECT p.user_id, p.month, p.plan,
       CASE WHEN a.created_at < p.month THEN p.month - CAST(a.created_at AS DATE) END AS tenure_days,
       coalesce(w.n, 0) AS active_days, coalesce(s.n, 0) AS segment_actions, coalesce(e.n, 0) AS emails_delivered,
       coalesce(c.n, 0) AS past_churns, coalesce(c.now, 0) > 0 AS churned
FROM p LEFT JOIN accounts a USING (user_id)
LEFT JOIN w ON w.user_id = p.user_id AND w.month = p.month LEFT JOIN s ON s.user_id = p.user_id AND s.month = p.month
LEFT JOIN e ON e.user_id = p.user_id AND e.month = p.month LEFT JOIN c ON c.user_id = p.user_id AND c.month = p.month
