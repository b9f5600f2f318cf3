-- Minimum row-count check on each source table.
WITH c AS (
  SELECT 'accounts' AS table_name, count(*) AS observed FROM accounts
  UNION ALL SELECT 'integrations', count(*) FROM integrations
  UNION ALL SELECT 'monthly_profiles', count(*) FROM monthly_profiles
  UNION ALL SELECT 'weekly_activity', count(*) FROM weekly_activity
  UNION ALL SELECT 'segment_actions', count(*) FROM segment_actions
  UNION ALL SELECT 'email_sends', count(*) FROM email_sends
  UNION ALL SELECT 'journeys', count(*) FROM journeys
  UNION ALL SELECT 'sms_rollup', count(*) FROM sms_rollup
  UNION ALL SELECT 'transactional_sends', count(*) FROM transactional_sends
  UNION ALL SELECT 'outreach_rollup', count(*) FROM outreach_rollup
  UNION ALL SELECT 'churn_details', count(*) FROM churn_details
  UNION ALL SELECT 'billing_orders', count(*) FROM billing_orders)
SELECT table_name, CASE WHEN observed >= 1000 THEN 'pass' ELSE 'warn' END AS status, observed, 1000::BIGINT AS threshold FROM c
