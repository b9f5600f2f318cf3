-- Final state of the streamed first activity per user: first segment date and action total, first delivered email date.
WITH s AS (SELECT user_id, min(action_date) AS first_segment_date, sum(all_action_count) AS segment_actions
           FROM segment_actions WHERE action_date >= DATE '2025-12-01' AND action_type LIKE '%segment%' GROUP BY 1),
e AS (SELECT user_id, min(send_date) AS first_email_date FROM email_sends
      WHERE send_date >= DATE '2025-12-01' AND sends.delivered > 0 GROUP BY 1)
SELECT coalesce(s.user_id, e.user_id) AS user_id, s.first_segment_date, s.segment_actions, e.first_email_date
FROM s FULL OUTER JOIN e ON e.user_id = s.user_id
