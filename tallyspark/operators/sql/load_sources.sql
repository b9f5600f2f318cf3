-- Rows read, exact repeats and rows without a first column per source table.
SELECT 'accounts' AS table_name, count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS exact_repeats, count(*) FILTER (WHERE user_id IS NULL) AS bad_rows FROM accounts
UNION ALL SELECT 'integrations', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM integrations)), count(*) FILTER (WHERE integration_id IS NULL) FROM integrations
UNION ALL SELECT 'monthly_profiles', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM monthly_profiles)), count(*) FILTER (WHERE user_id IS NULL) FROM monthly_profiles
UNION ALL SELECT 'weekly_activity', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weekly_activity)), count(*) FILTER (WHERE user_id IS NULL) FROM weekly_activity
UNION ALL SELECT 'segment_actions', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM segment_actions)), count(*) FILTER (WHERE user_id IS NULL) FROM segment_actions
UNION ALL SELECT 'email_sends', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM email_sends)), count(*) FILTER (WHERE user_id IS NULL) FROM email_sends
UNION ALL SELECT 'journeys', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM journeys)), count(*) FILTER (WHERE journey_id IS NULL) FROM journeys
UNION ALL SELECT 'sms_rollup', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sms_rollup)), count(*) FILTER (WHERE user_id IS NULL) FROM sms_rollup
UNION ALL SELECT 'transactional_sends', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactional_sends)), count(*) FILTER (WHERE user_id IS NULL) FROM transactional_sends
UNION ALL SELECT 'outreach_rollup', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM outreach_rollup)), count(*) FILTER (WHERE user_id IS NULL) FROM outreach_rollup
UNION ALL SELECT 'churn_details', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM churn_details)), count(*) FILTER (WHERE user_id IS NULL) FROM churn_details
UNION ALL SELECT 'billing_orders', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_orders)), count(*) FILTER (WHERE order_id IS NULL) FROM billing_orders
