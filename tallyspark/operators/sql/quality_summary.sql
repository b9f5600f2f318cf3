-- Roll-up of the weekly run's checks: counts, pass flag and summary text.
WITH r_daily_connections AS {daily_connections},
r_channel_summary AS {channel_summary},
r_plan_distribution AS {plan_distribution},
r_engagement_by_tier AS {engagement_by_tier},
r_eligible_engagement AS {eligible_engagement},
r_product_attachment AS {product_attachment},
r_acquisition_conversion AS {acquisition_conversion},
r_treatment_lift AS {treatment_lift},
r_retention_by_behavior AS {retention_by_behavior},
r_platform_churn AS {platform_churn},
r_upgrade_rate AS {upgrade_rate},
r_free_to_paid AS {free_to_paid},
r_plan_tier_metrics AS {plan_tier_metrics},
r_industry_breakdown AS {industry_breakdown},
r_value_segments AS {value_segments},
r_geography_breakdown AS {geography_breakdown},
r_language_breakdown AS {language_breakdown},
r_activation_funnel AS {activation_funnel},
r_time_to_value AS {time_to_value},
r_feature_conversion AS {feature_conversion},
r_product_stacking AS {product_stacking},
r_weekly_cohort_retention AS {weekly_cohort_retention},
r_churn_timing AS {churn_timing},
rate_rows AS (
  SELECT 'channel_summary' AS result, 'signup_rate_pct' AS column_name, min(signup_rate_pct)::DOUBLE AS observed_min, max(signup_rate_pct)::DOUBLE AS observed_max FROM r_channel_summary
  UNION ALL SELECT 'plan_distribution' AS result, 'pct' AS column_name, min(pct)::DOUBLE AS observed_min, max(pct)::DOUBLE AS observed_max FROM r_plan_distribution
  UNION ALL SELECT 'engagement_by_tier' AS result, 'wau_pct' AS column_name, min(wau_pct)::DOUBLE AS observed_min, max(wau_pct)::DOUBLE AS observed_max FROM r_engagement_by_tier
  UNION ALL SELECT 'eligible_engagement' AS result, 'engagement_rate' AS column_name, min(engagement_rate)::DOUBLE AS observed_min, max(engagement_rate)::DOUBLE AS observed_max FROM r_eligible_engagement
  UNION ALL SELECT 'product_attachment' AS result, 'automation_pct' AS column_name, min(automation_pct)::DOUBLE AS observed_min, max(automation_pct)::DOUBLE AS observed_max FROM r_product_attachment
  UNION ALL SELECT 'product_attachment' AS result, 'sms_pct' AS column_name, min(sms_pct)::DOUBLE AS observed_min, max(sms_pct)::DOUBLE AS observed_max FROM r_product_attachment
  UNION ALL SELECT 'product_attachment' AS result, 'tx_email_pct' AS column_name, min(tx_email_pct)::DOUBLE AS observed_min, max(tx_email_pct)::DOUBLE AS observed_max FROM r_product_attachment
  UNION ALL SELECT 'product_attachment' AS result, 'chat_pct' AS column_name, min(chat_pct)::DOUBLE AS observed_min, max(chat_pct)::DOUBLE AS observed_max FROM r_product_attachment
  UNION ALL SELECT 'acquisition_conversion' AS result, 'conversion_rate' AS column_name, min(conversion_rate)::DOUBLE AS observed_min, max(conversion_rate)::DOUBLE AS observed_max FROM r_acquisition_conversion
  UNION ALL SELECT 'treatment_lift' AS result, 'segment_pct' AS column_name, min(segment_pct)::DOUBLE AS observed_min, max(segment_pct)::DOUBLE AS observed_max FROM r_treatment_lift
  UNION ALL SELECT 'treatment_lift' AS result, 'email_pct' AS column_name, min(email_pct)::DOUBLE AS observed_min, max(email_pct)::DOUBLE AS observed_max FROM r_treatment_lift
  UNION ALL SELECT 'retention_by_behavior' AS result, 'churn_pct' AS column_name, min(churn_pct)::DOUBLE AS observed_min, max(churn_pct)::DOUBLE AS observed_max FROM r_retention_by_behavior
  UNION ALL SELECT 'retention_by_behavior' AS result, 'disconnect_pct' AS column_name, min(disconnect_pct)::DOUBLE AS observed_min, max(disconnect_pct)::DOUBLE AS observed_max FROM r_retention_by_behavior
  UNION ALL SELECT 'platform_churn' AS result, 'churn_pct' AS column_name, min(churn_pct)::DOUBLE AS observed_min, max(churn_pct)::DOUBLE AS observed_max FROM r_platform_churn
  UNION ALL SELECT 'upgrade_rate' AS result, 'upgrade_rate' AS column_name, min(upgrade_rate)::DOUBLE AS observed_min, max(upgrade_rate)::DOUBLE AS observed_max FROM r_upgrade_rate
  UNION ALL SELECT 'free_to_paid' AS result, 'conversion_rate' AS column_name, min(conversion_rate)::DOUBLE AS observed_min, max(conversion_rate)::DOUBLE AS observed_max FROM r_free_to_paid
  UNION ALL SELECT 'plan_tier_metrics' AS result, 'wau_pct' AS column_name, min(wau_pct)::DOUBLE AS observed_min, max(wau_pct)::DOUBLE AS observed_max FROM r_plan_tier_metrics
  UNION ALL SELECT 'plan_tier_metrics' AS result, 'segment_pct' AS column_name, min(segment_pct)::DOUBLE AS observed_min, max(segment_pct)::DOUBLE AS observed_max FROM r_plan_tier_metrics
  UNION ALL SELECT 'plan_tier_metrics' AS result, 'automation_pct' AS column_name, min(automation_pct)::DOUBLE AS observed_min, max(automation_pct)::DOUBLE AS observed_max FROM r_plan_tier_metrics
  UNION ALL SELECT 'plan_tier_metrics' AS result, 'sms_pct' AS column_name, min(sms_pct)::DOUBLE AS observed_min, max(sms_pct)::DOUBLE AS observed_max FROM r_plan_tier_metrics
  UNION ALL SELECT 'plan_tier_metrics' AS result, 'email_pct' AS column_name, min(email_pct)::DOUBLE AS observed_min, max(email_pct)::DOUBLE AS observed_max FROM r_plan_tier_metrics
  UNION ALL SELECT 'value_segments' AS result, 'ecomm_pct' AS column_name, min(ecomm_pct)::DOUBLE AS observed_min, max(ecomm_pct)::DOUBLE AS observed_max FROM r_value_segments
  UNION ALL SELECT 'value_segments' AS result, 'high_value_pct' AS column_name, min(high_value_pct)::DOUBLE AS observed_min, max(high_value_pct)::DOUBLE AS observed_max FROM r_value_segments
  UNION ALL SELECT 'activation_funnel' AS result, 'wau_rate' AS column_name, min(wau_rate)::DOUBLE AS observed_min, max(wau_rate)::DOUBLE AS observed_max FROM r_activation_funnel
  UNION ALL SELECT 'activation_funnel' AS result, 'email_30d_rate' AS column_name, min(email_30d_rate)::DOUBLE AS observed_min, max(email_30d_rate)::DOUBLE AS observed_max FROM r_activation_funnel
  UNION ALL SELECT 'activation_funnel' AS result, 'segment_30d_rate' AS column_name, min(segment_30d_rate)::DOUBLE AS observed_min, max(segment_30d_rate)::DOUBLE AS observed_max FROM r_activation_funnel
  UNION ALL SELECT 'activation_funnel' AS result, 'automation_rate' AS column_name, min(automation_rate)::DOUBLE AS observed_min, max(automation_rate)::DOUBLE AS observed_max FROM r_activation_funnel
  UNION ALL SELECT 'product_stacking' AS result, 'wau_pct' AS column_name, min(wau_pct)::DOUBLE AS observed_min, max(wau_pct)::DOUBLE AS observed_max FROM r_product_stacking),
rate_bounds AS (
  SELECT result, column_name,
         CASE WHEN observed_min < 0 OR observed_max > 100 THEN 'fail' ELSE 'pass' END AS status, observed_min, observed_max
  FROM rate_rows),
v AS (
  SELECT coalesce(max(segment_pct) FILTER (WHERE cohort = 'with_analyzer'), 0) AS sa,
         coalesce(max(segment_pct) FILTER (WHERE cohort = 'without_analyzer'), 0) AS sb,
         coalesce(max(email_pct) FILTER (WHERE cohort = 'with_analyzer'), 0) AS ea,
         coalesce(max(email_pct) FILTER (WHERE cohort = 'without_analyzer'), 0) AS eb FROM r_treatment_lift),
w AS (SELECT coalesce(max(disconnect_pct) FILTER (WHERE behavior = 'no_segment_activity'), 0) AS da,
             coalesce(max(disconnect_pct) FILTER (WHERE behavior = 'segment_creators'), 0) AS db FROM r_retention_by_behavior),
x AS (SELECT coalesce(max(upgrade_rate) FILTER (WHERE cohort = 'active_segmenters'), 0) AS ua,
             coalesce(max(upgrade_rate) FILTER (WHERE cohort = 'non_segmenters'), 0) AS ub FROM r_upgrade_rate),
y AS (SELECT coalesce(max(conversion_rate) FILTER (WHERE cohort = 'with_analyzer'), 0) AS fa,
             coalesce(max(conversion_rate) FILTER (WHERE cohort = 'in_pop'), 0) AS fb FROM r_free_to_paid),
cc AS (
  SELECT 'segment_lift' AS comparison, round(CASE WHEN sb = 0 THEN 0 ELSE sa / sb END, 1) AS result FROM v
  UNION ALL SELECT 'email_lift', round(CASE WHEN eb = 0 THEN 0 ELSE ea / eb END, 1) FROM v
  UNION ALL SELECT 'disconnect_reduction', round(CASE WHEN da = 0 THEN 0 ELSE 100 * (da - db) / da END, 1) FROM w
  UNION ALL SELECT 'upgrade_multiplier', round(CASE WHEN ub = 0 THEN 0 ELSE ua / ub END, 1) FROM x
  UNION ALL SELECT 'free_to_paid', round(fa - fb, 1) FROM y),
rq AS (
  SELECT CASE WHEN count(*) >= 2 THEN 'pass' ELSE 'warn' END AS status FROM r_channel_summary
  UNION ALL SELECT CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE channel IS NULL) / count(*) <= 0.05 THEN 'pass' ELSE 'warn' END
  FROM r_daily_connections),
ls AS (SELECT CASE WHEN result > 0 THEN 'pass' ELSE 'warn' END AS status FROM cc
       WHERE comparison IN ('segment_lift', 'email_lift', 'upgrade_multiplier')),
ccheck AS (
  SELECT CASE WHEN a.connected IS NOT NULL AND b.total IS NOT NULL AND a.connected = b.total THEN 'pass' ELSE 'warn' END AS status
  FROM r_activation_funnel a FULL OUTER JOIN r_product_attachment b ON a.channel = b.channel),
wk AS (SELECT lower(channel) AS channel, day - CAST(dayofweek(day) AS INTEGER) AS week, sum(connections) AS value
       FROM r_daily_connections GROUP BY 1, 2),
wow AS (
  SELECT CASE WHEN coalesce(p.value, 0) <> 0 AND abs(w.value - p.value) / abs(p.value) > 0.5 THEN 'warn' ELSE 'pass' END AS status
  FROM wk w LEFT JOIN wk p ON p.channel = w.channel AND p.week + 7 = w.week),
statuses AS (
  SELECT status FROM rq UNION ALL SELECT status FROM rate_bounds UNION ALL SELECT status FROM ls
  UNION ALL SELECT status FROM ccheck UNION ALL SELECT status FROM wow),
qs AS (
  SELECT count(*) AS checks, count(*) FILTER (WHERE status = 'fail') AS failures,
         count(*) FILTER (WHERE status = 'warn') AS warnings FROM statuses)
SELECT checks, failures, warnings, failures = 0 AS passed,
       CASE WHEN failures = 0 AND warnings = 0 THEN 'All checks passed'
            ELSE concat_ws(', ', CASE WHEN failures > 0 THEN failures || ' failed' END,
                                 CASE WHEN warnings > 0 THEN warnings || ' warnings' END) END AS summary
FROM qs
