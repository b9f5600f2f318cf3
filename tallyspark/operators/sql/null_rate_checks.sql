-- NULL share of every top-level column of every source table (a struct is NULL only as a whole).
WITH r AS (
  SELECT 'accounts' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "user_id" IS NULL) / count(*) END AS observed FROM accounts
  UNION ALL SELECT 'accounts' AS table_name, 'primary_plan_type' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "primary_plan_type" IS NULL) / count(*) END AS observed FROM accounts
  UNION ALL SELECT 'accounts' AS table_name, 'created_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "created_at" IS NULL) / count(*) END AS observed FROM accounts
  UNION ALL SELECT 'integrations' AS table_name, 'integration_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "integration_id" IS NULL) / count(*) END AS observed FROM integrations
  UNION ALL SELECT 'integrations' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "user_id" IS NULL) / count(*) END AS observed FROM integrations
  UNION ALL SELECT 'integrations' AS table_name, 'name' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "name" IS NULL) / count(*) END AS observed FROM integrations
  UNION ALL SELECT 'integrations' AS table_name, 'type' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "type" IS NULL) / count(*) END AS observed FROM integrations
  UNION ALL SELECT 'integrations' AS table_name, 'created_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "created_at" IS NULL) / count(*) END AS observed FROM integrations
  UNION ALL SELECT 'integrations' AS table_name, 'user_created_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "user_created_at" IS NULL) / count(*) END AS observed FROM integrations
  UNION ALL SELECT 'integrations' AS table_name, 'is_deleted' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "is_deleted" IS NULL) / count(*) END AS observed FROM integrations
  UNION ALL SELECT 'integrations' AS table_name, 'deleted_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "deleted_at" IS NULL) / count(*) END AS observed FROM integrations
  UNION ALL SELECT 'monthly_profiles' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "user_id" IS NULL) / count(*) END AS observed FROM monthly_profiles
  UNION ALL SELECT 'monthly_profiles' AS table_name, 'month' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "month" IS NULL) / count(*) END AS observed FROM monthly_profiles
  UNION ALL SELECT 'monthly_profiles' AS table_name, 'monthly_plan' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "monthly_plan" IS NULL) / count(*) END AS observed FROM monthly_profiles
  UNION ALL SELECT 'monthly_profiles' AS table_name, 'email_inline' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "email_inline" IS NULL) / count(*) END AS observed FROM monthly_profiles
  UNION ALL SELECT 'monthly_profiles' AS table_name, 'analyzer_enabled' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "analyzer_enabled" IS NULL) / count(*) END AS observed FROM monthly_profiles
  UNION ALL SELECT 'monthly_profiles' AS table_name, 'industry' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "industry" IS NULL) / count(*) END AS observed FROM monthly_profiles
  UNION ALL SELECT 'monthly_profiles' AS table_name, 'ecomm_level' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "ecomm_level" IS NULL) / count(*) END AS observed FROM monthly_profiles
  UNION ALL SELECT 'monthly_profiles' AS table_name, 'is_high_value' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "is_high_value" IS NULL) / count(*) END AS observed FROM monthly_profiles
  UNION ALL SELECT 'monthly_profiles' AS table_name, 'country' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "country" IS NULL) / count(*) END AS observed FROM monthly_profiles
  UNION ALL SELECT 'monthly_profiles' AS table_name, 'language' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "language" IS NULL) / count(*) END AS observed FROM monthly_profiles
  UNION ALL SELECT 'weekly_activity' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "user_id" IS NULL) / count(*) END AS observed FROM weekly_activity
  UNION ALL SELECT 'weekly_activity' AS table_name, 'week' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "week" IS NULL) / count(*) END AS observed FROM weekly_activity
  UNION ALL SELECT 'weekly_activity' AS table_name, 'wau' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "wau" IS NULL) / count(*) END AS observed FROM weekly_activity
  UNION ALL SELECT 'weekly_activity' AS table_name, 'active_days' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "active_days" IS NULL) / count(*) END AS observed FROM weekly_activity
  UNION ALL SELECT 'weekly_activity' AS table_name, 'logins' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "logins" IS NULL) / count(*) END AS observed FROM weekly_activity
  UNION ALL SELECT 'segment_actions' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "user_id" IS NULL) / count(*) END AS observed FROM segment_actions
  UNION ALL SELECT 'segment_actions' AS table_name, 'action_date' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "action_date" IS NULL) / count(*) END AS observed FROM segment_actions
  UNION ALL SELECT 'segment_actions' AS table_name, 'action_type' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "action_type" IS NULL) / count(*) END AS observed FROM segment_actions
  UNION ALL SELECT 'segment_actions' AS table_name, 'all_action_count' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "all_action_count" IS NULL) / count(*) END AS observed FROM segment_actions
  UNION ALL SELECT 'segment_actions' AS table_name, 'loaded_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "loaded_at" IS NULL) / count(*) END AS observed FROM segment_actions
  UNION ALL SELECT 'email_sends' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "user_id" IS NULL) / count(*) END AS observed FROM email_sends
  UNION ALL SELECT 'email_sends' AS table_name, 'send_date' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "send_date" IS NULL) / count(*) END AS observed FROM email_sends
  UNION ALL SELECT 'email_sends' AS table_name, 'campaign_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "campaign_id" IS NULL) / count(*) END AS observed FROM email_sends
  UNION ALL SELECT 'email_sends' AS table_name, 'sends' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "sends" IS NULL) / count(*) END AS observed FROM email_sends
  UNION ALL SELECT 'email_sends' AS table_name, 'loaded_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "loaded_at" IS NULL) / count(*) END AS observed FROM email_sends
  UNION ALL SELECT 'journeys' AS table_name, 'journey_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "journey_id" IS NULL) / count(*) END AS observed FROM journeys
  UNION ALL SELECT 'journeys' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "user_id" IS NULL) / count(*) END AS observed FROM journeys
  UNION ALL SELECT 'journeys' AS table_name, 'journey_name' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "journey_name" IS NULL) / count(*) END AS observed FROM journeys
  UNION ALL SELECT 'journeys' AS table_name, 'status' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "status" IS NULL) / count(*) END AS observed FROM journeys
  UNION ALL SELECT 'journeys' AS table_name, 'step_count' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "step_count" IS NULL) / count(*) END AS observed FROM journeys
  UNION ALL SELECT 'journeys' AS table_name, 'created_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "created_at" IS NULL) / count(*) END AS observed FROM journeys
  UNION ALL SELECT 'sms_rollup' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "user_id" IS NULL) / count(*) END AS observed FROM sms_rollup
  UNION ALL SELECT 'sms_rollup' AS table_name, 'day' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "day" IS NULL) / count(*) END AS observed FROM sms_rollup
  UNION ALL SELECT 'sms_rollup' AS table_name, 'metrics' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "metrics" IS NULL) / count(*) END AS observed FROM sms_rollup
  UNION ALL SELECT 'transactional_sends' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "user_id" IS NULL) / count(*) END AS observed FROM transactional_sends
  UNION ALL SELECT 'transactional_sends' AS table_name, 'day' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "day" IS NULL) / count(*) END AS observed FROM transactional_sends
  UNION ALL SELECT 'transactional_sends' AS table_name, 'sent' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "sent" IS NULL) / count(*) END AS observed FROM transactional_sends
  UNION ALL SELECT 'transactional_sends' AS table_name, 'delivered' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "delivered" IS NULL) / count(*) END AS observed FROM transactional_sends
  UNION ALL SELECT 'outreach_rollup' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "user_id" IS NULL) / count(*) END AS observed FROM outreach_rollup
  UNION ALL SELECT 'outreach_rollup' AS table_name, 'day' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "day" IS NULL) / count(*) END AS observed FROM outreach_rollup
  UNION ALL SELECT 'outreach_rollup' AS table_name, 'is_chat_outreach' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "is_chat_outreach" IS NULL) / count(*) END AS observed FROM outreach_rollup
  UNION ALL SELECT 'outreach_rollup' AS table_name, 'delivery_metrics' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "delivery_metrics" IS NULL) / count(*) END AS observed FROM outreach_rollup
  UNION ALL SELECT 'churn_details' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "user_id" IS NULL) / count(*) END AS observed FROM churn_details
  UNION ALL SELECT 'churn_details' AS table_name, 'churned_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "churned_at" IS NULL) / count(*) END AS observed FROM churn_details
  UNION ALL SELECT 'churn_details' AS table_name, 'reason' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "reason" IS NULL) / count(*) END AS observed FROM churn_details
  UNION ALL SELECT 'churn_details' AS table_name, 'plan_at_churn' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "plan_at_churn" IS NULL) / count(*) END AS observed FROM churn_details
  UNION ALL SELECT 'billing_orders' AS table_name, 'order_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "order_id" IS NULL) / count(*) END AS observed FROM billing_orders
  UNION ALL SELECT 'billing_orders' AS table_name, 'user_id' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "user_id" IS NULL) / count(*) END AS observed FROM billing_orders
  UNION ALL SELECT 'billing_orders' AS table_name, 'ordered_at' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "ordered_at" IS NULL) / count(*) END AS observed FROM billing_orders
  UNION ALL SELECT 'billing_orders' AS table_name, 'new_conversion' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "new_conversion" IS NULL) / count(*) END AS observed FROM billing_orders
  UNION ALL SELECT 'billing_orders' AS table_name, 'plan' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "plan" IS NULL) / count(*) END AS observed FROM billing_orders
  UNION ALL SELECT 'billing_orders' AS table_name, 'amount' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "amount" IS NULL) / count(*) END AS observed FROM billing_orders
  UNION ALL SELECT 'billing_orders' AS table_name, 'days_from_signup_to_order' AS column_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "days_from_signup_to_order" IS NULL) / count(*) END AS observed FROM billing_orders)
SELECT table_name, column_name, CASE WHEN observed <= 0.05 THEN 'pass' ELSE 'warn' END AS status, observed,
       0.05::DOUBLE AS threshold
FROM r
