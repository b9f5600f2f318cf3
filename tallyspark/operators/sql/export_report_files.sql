-- Rows of each of the 23 weekly report results.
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
r_churn_timing AS {churn_timing}
SELECT 'daily_connections' AS result, count(*) AS rows FROM r_daily_connections
UNION ALL SELECT 'channel_summary' AS result, count(*) AS rows FROM r_channel_summary
UNION ALL SELECT 'plan_distribution' AS result, count(*) AS rows FROM r_plan_distribution
UNION ALL SELECT 'engagement_by_tier' AS result, count(*) AS rows FROM r_engagement_by_tier
UNION ALL SELECT 'eligible_engagement' AS result, count(*) AS rows FROM r_eligible_engagement
UNION ALL SELECT 'product_attachment' AS result, count(*) AS rows FROM r_product_attachment
UNION ALL SELECT 'acquisition_conversion' AS result, count(*) AS rows FROM r_acquisition_conversion
UNION ALL SELECT 'treatment_lift' AS result, count(*) AS rows FROM r_treatment_lift
UNION ALL SELECT 'retention_by_behavior' AS result, count(*) AS rows FROM r_retention_by_behavior
UNION ALL SELECT 'platform_churn' AS result, count(*) AS rows FROM r_platform_churn
UNION ALL SELECT 'upgrade_rate' AS result, count(*) AS rows FROM r_upgrade_rate
UNION ALL SELECT 'free_to_paid' AS result, count(*) AS rows FROM r_free_to_paid
UNION ALL SELECT 'plan_tier_metrics' AS result, count(*) AS rows FROM r_plan_tier_metrics
UNION ALL SELECT 'industry_breakdown' AS result, count(*) AS rows FROM r_industry_breakdown
UNION ALL SELECT 'value_segments' AS result, count(*) AS rows FROM r_value_segments
UNION ALL SELECT 'geography_breakdown' AS result, count(*) AS rows FROM r_geography_breakdown
UNION ALL SELECT 'language_breakdown' AS result, count(*) AS rows FROM r_language_breakdown
UNION ALL SELECT 'activation_funnel' AS result, count(*) AS rows FROM r_activation_funnel
UNION ALL SELECT 'time_to_value' AS result, count(*) AS rows FROM r_time_to_value
UNION ALL SELECT 'feature_conversion' AS result, count(*) AS rows FROM r_feature_conversion
UNION ALL SELECT 'product_stacking' AS result, count(*) AS rows FROM r_product_stacking
UNION ALL SELECT 'weekly_cohort_retention' AS result, count(*) AS rows FROM r_weekly_cohort_retention
UNION ALL SELECT 'churn_timing' AS result, count(*) AS rows FROM r_churn_timing
