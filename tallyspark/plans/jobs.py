"""Runnable jobs: each takes a Spark session and a folder of Parquet source tables
(``<data_dir>/<table>.parquet``) and returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
compose live in ``tallyspark.operators``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_REPORT, ReportConfig
from ..functions.exprs import is_blank
from ..functions.joins import join_null_safe
from ..functions.shared import written
from ..functions.versions import Versions
from ..operators import (
    channel,
    day_facts,
    engagement,
    experiments,
    features,
    forecast,
    headlines,
    insights,
    journeys,
    kpi,
    profile,
    quality,
    recipes,
    retention_model,
    revenue,
    segments,
    stats,
)
from ..operators.population import ChannelModel, user_feature_flags
from ..sources.schemas import FRESHNESS_COLUMNS, SOURCE_TABLES
from ..sources.tables import Tables, load_sources, read_as_text, write_result
from ..streaming import incremental
from . import weekly


def utc_session(spark: SparkSession) -> SparkSession:
    """Dates in every report are UTC calendar dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def channel_model(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_REPORT) -> ChannelModel:
    return ChannelModel(Tables(utc_session(spark), data_dir), cfg)


def run_daily_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.daily_connections(channel_model(spark, data_dir))


def run_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.channel_summary(channel_model(spark, data_dir))


def run_plan_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.plan_distribution(channel_model(spark, data_dir))


def run_engagement_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.engagement_by_tier(channel_model(spark, data_dir))


def run_eligible_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.eligible_engagement(channel_model(spark, data_dir))


def run_product_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.product_attachment(channel_model(spark, data_dir))


def run_acquisition_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.acquisition_conversion(channel_model(spark, data_dir))


def run_treatment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.treatment_lift(channel_model(spark, data_dir))


def run_retention_by_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.retention_by_behavior(channel_model(spark, data_dir))


def run_platform_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.platform_churn(channel_model(spark, data_dir))


def run_upgrade_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.upgrade_rate(channel_model(spark, data_dir))


def run_free_to_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.free_to_paid(channel_model(spark, data_dir))


def run_plan_tier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.plan_tier_metrics(channel_model(spark, data_dir))


def run_industry_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.industry_breakdown(channel_model(spark, data_dir))


def run_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.value_segments(channel_model(spark, data_dir))


def run_geography_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.geography_breakdown(channel_model(spark, data_dir))


def run_language_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel.language_breakdown(channel_model(spark, data_dir))


def run_activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.activation_funnel(channel_model(spark, data_dir))


def run_activation_funnel_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.activation_funnel_strict(channel_model(spark, data_dir))


def run_time_to_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.time_to_value(channel_model(spark, data_dir))


def run_feature_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.feature_conversion(channel_model(spark, data_dir))


def run_product_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.product_stacking(channel_model(spark, data_dir))


def run_weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.weekly_cohort_retention(channel_model(spark, data_dir))


def run_churn_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.churn_timing(channel_model(spark, data_dir))


def run_user_feature_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_feature_flags(channel_model(spark, data_dir))


# -- derived results -------------------------------------------------------


# User facts read by the four reports a cohort comparison combines.
CONTRAST_FACTS = ("segment", "seg_actions", "email_any", "delivered", "segment_recent", "churned",
                  "disconnected", "segment_window", "converted")


def run_cohort_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    m = channel_model(spark, data_dir).share(CONTRAST_FACTS)
    return insights.cohort_contrast(
        channel.treatment_lift(m), channel.retention_by_behavior(m), channel.upgrade_rate(m), channel.free_to_paid(m)
    )


def run_funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.funnel_dropoff(journeys.activation_funnel(channel_model(spark, data_dir)))


def run_feature_lift_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.feature_lift_ranking(journeys.feature_conversion(channel_model(spark, data_dir)))


def run_stacking_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.stacking_effect(journeys.product_stacking(channel_model(spark, data_dir)))


def run_retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    m = channel_model(spark, data_dir)
    return insights.retention_rates(journeys.weekly_cohort_retention(m), m.cfg.retention_offsets)


def run_churn_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.churn_windows(journeys.churn_timing(channel_model(spark, data_dir)))


def run_benchmark_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    m = channel_model(spark, data_dir).share(("active", "automation", "sms", "tx_email", "chat"))
    return insights.benchmark_scorecard(
        channel.channel_summary(m), channel.engagement_by_tier(m), channel.product_attachment(m), m.cfg
    )


# -- weekly run --------------------------------------------------------------


def output_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Shared folder of a job's written outputs, one per source folder, so runs
    over different sources never resume or replace each other's outputs."""
    import hashlib

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(weekly.shared_root(spark), "tallyspark", job, tag)


@contextmanager
def new_version(spark: SparkSession, data_dir: str, job: str, subject: str) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
    """A function that writes a result as JSON records and returns it read back.

    All results of the block are one version of the job's outputs, which is
    published when the block ends without an error.
    """
    outputs = Versions(spark, os.path.join(output_root(spark, job, data_dir), subject))
    folder = outputs.begin()

    def save(name: str, frame: DataFrame) -> DataFrame:
        write_result(frame, os.path.join(folder, name), "json")
        return spark.read.schema(frame.schema).json(os.path.join(folder, name))

    yield save
    outputs.publish(folder)


def run_weekly(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_REPORT) -> weekly.WeeklyReport:
    report = weekly.WeeklyReport(utc_session(spark), data_dir, output_root(spark, "weekly_report", data_dir), cfg)
    report.run()
    return report


def run_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_weekly(spark, data_dir).output("headline")


def weekly_frames(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_REPORT):
    """The weekly run's reports, derived results and checks as lazy frames over
    one materialized set of user facts (written once to the shared folder)."""
    shared = os.path.join(output_root(spark, "weekly_inputs", data_dir), f"as_of={cfg.as_of.isoformat()}", uuid.uuid4().hex)
    m = channel_model(spark, data_dir, cfg).materialize(shared)
    reports = weekly.report_frames(m)
    derived = weekly.derived_frames(reports, cfg)
    checks = weekly.check_frames(reports, derived)
    return m, reports, derived, checks


def run_threshold_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    m = channel_model(spark, data_dir).share(CONTRAST_FACTS)
    free_paid = channel.free_to_paid(m)
    contrast = insights.cohort_contrast(
        channel.treatment_lift(m), channel.retention_by_behavior(m), channel.upgrade_rate(m), free_paid
    )
    # No rule looks at the data checks.
    headline = insights.headline_metrics(contrast, channel.daily_connections(m), free_paid, None, m.cfg)
    return insights.threshold_recommendations(headline)


def run_industry_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return headlines.grouped_headlines(channel_model(spark, data_dir).share(CONTRAST_FACTS), "industry")


def run_rate_bound_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, checks = weekly_frames(spark, data_dir)
    return checks["rate_bound_checks"]


def run_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, checks = weekly_frames(spark, data_dir)
    return quality.quality_summary(*checks.values())


# Run dates of the metric history: four weekly runs and a rerun of the third.
HISTORY_RUN_DATES = (
    date(2026, 3, 25),
    date(2026, 4, 1),
    date(2026, 4, 8),
    date(2026, 4, 15),
    date(2026, 4, 8),
)


def run_weekly_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    root = output_root(spark, "metric_history", data_dir)
    return weekly.weekly_metric_history(utc_session(spark), data_dir, root, list(HISTORY_RUN_DATES))


def run_export_report_files(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_REPORT) -> DataFrame:
    exports = Versions(utc_session(spark), os.path.join(output_root(spark, "exports", data_dir), f"as_of={cfg.as_of.isoformat()}"))
    folder = exports.begin()
    m = channel_model(spark, data_dir, cfg).materialize(os.path.join(folder, "_shared"))
    rows = weekly.export_report_files(weekly.report_frames(m), folder)
    exports.publish(folder)
    return rows


# -- checks ------------------------------------------------------------------


def run_report_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    m = channel_model(spark, data_dir)
    return quality.report_quality_checks(channel.channel_summary(m), channel.daily_connections(m))


def run_row_count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(utc_session(spark), data_dir)
    return reduce(DataFrame.unionByName, [quality.check_row_count(t[n], n) for n in SOURCE_TABLES])


def run_null_rate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(utc_session(spark), data_dir)
    return reduce(DataFrame.unionByName, [quality.check_null_rates(t[n], n) for n in SOURCE_TABLES])


# Time at which source freshness is judged.
FRESHNESS_CHECKED_AT = datetime(2026, 5, 2, tzinfo=timezone.utc)


def run_source_freshness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(utc_session(spark), data_dir)
    return reduce(
        DataFrame.unionByName,
        [quality.check_freshness(t[n], n, c, FRESHNESS_CHECKED_AT) for n, c in FRESHNESS_COLUMNS],
    )


def run_lift_sign_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lift_sign_checks(run_cohort_contrast(spark, data_dir))


def run_count_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    m = channel_model(spark, data_dir).share(
        ("became_wau", "first_email", "first_segment", "automation", "sms", "tx_email", "chat")
    )
    return quality.count_consistency_check(journeys.activation_funnel(m), channel.product_attachment(m))


def run_week_over_week_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.week_over_week_check(channel.daily_connections(channel_model(spark, data_dir)))


def run_load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    quarantine = os.path.join(output_root(spark, "sources", data_dir), "quarantine")
    _, summary = load_sources(utc_session(spark), data_dir, quarantine)
    return summary


# -- profiling -----------------------------------------------------------------

# Columns of the automation table profiled as text.
PROFILED_JOURNEY_COLUMNS = ("journey_id", "user_id", "journey_name", "status", "step_count")


def journeys_profile(spark: SparkSession, data_dir: str) -> profile.Profile:
    t = Tables(utc_session(spark), data_dir)
    return profile.Profile(t.journeys, PROFILED_JOURNEY_COLUMNS)


def run_infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys_profile(spark, data_dir).types


def run_profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys_profile(spark, data_dir).completeness


def run_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys_profile(spark, data_dir).numeric


def run_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys_profile(spark, data_dir).outliers


def run_profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys_profile(spark, data_dir).text


def run_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys_profile(spark, data_dir).top


def run_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys_profile(spark, data_dir).flags


def run_profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the automation table; write the per-column profile and the dataset
    row as JSON records; return the dataset row."""
    p = journeys_profile(spark, data_dir)
    with new_version(spark, data_dir, "profiles", "journeys") as save:
        return save("dataset", p.dataset(save("columns", p.columns_profile())))


def run_numeric_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(utc_session(spark), data_dir)
    return profile.numeric_quantiles_approx(
        {
            "segment_actions.all_action_count": t.segment_actions.select("all_action_count"),
            "email_sends.sends.delivered": t.email_sends.select("sends.delivered"),
            "email_sends.sends.sent": t.email_sends.select("sends.sent"),
        }
    )


def orders_summary(spark: SparkSession, data_dir: str) -> profile.SummaryReport:
    t = Tables(utc_session(spark), data_dir)
    return profile.SummaryReport(t.billing_orders, by="plan")


def run_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_summary(spark, data_dir).numeric_summary()


# Numeric columns shown in the per-plan breakdown of orders.
GROUP_SUMMARY_COLUMNS = ("amount", "days_from_signup_to_order")


def run_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_summary(spark, data_dir).group_summary(list(GROUP_SUMMARY_COLUMNS))


def run_summary_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_summary(spark, data_dir).highlights()


def run_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary report of billing orders; the parts are written as JSON beside it."""
    s = orders_summary(spark, data_dir)
    with new_version(spark, data_dir, "summaries", "billing_orders") as save:
        summary = save("numeric_summary", s.numeric_summary())
        save("group_summary", s.group_summary(list(GROUP_SUMMARY_COLUMNS)))
        return save("report", s.report(summary, save("highlights", s.highlights(summary))))


# -- KPIs ------------------------------------------------------------------------

def kpi_definitions(name: str) -> list[kpi.KpiDefinition]:
    """One of the definition lists kept as JSON records beside this module."""
    return kpi.read_definitions(resources.files(__package__).joinpath("kpis", f"{name}.json").read_text())


def _order_kpi_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(utc_session(spark), data_dir)
    return kpi.kpi_values(read_as_text(t.billing_orders), kpi_definitions("orders"))


def run_kpi_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _order_kpi_values(spark, data_dir).drop("actual_raw")


def _order_kpi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    defs = kpi.definitions_frame(spark, kpi_definitions("orders"))
    return kpi.kpi_status(_order_kpi_values(spark, data_dir), defs)


def run_kpi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _order_kpi_status(spark, data_dir)


def run_kpi_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI health of the orders table; status rows and the health row are written as JSON."""
    with new_version(spark, data_dir, "kpis", "billing_orders") as save:
        return save("health", kpi.kpi_health(save("status", _order_kpi_status(spark, data_dir))))


def run_kpi_scorecard(
    spark: SparkSession, data_dir: str, definitions: list[kpi.KpiDefinition] | None = None
) -> DataFrame:
    """Every KPI of a definition list per month and plan, with the group's health
    score. The health rows are written as JSON to a folder of this run."""
    definitions = definitions or kpi_definitions("monthly_orders")
    by = ["month", "plan"]
    orders = _orders(spark, data_dir)
    rows = orders.select(
        revenue.month_of("ordered_at").alias("month"), *[F.col(c).cast("string").alias(c) for c in orders.columns]
    )
    values = kpi.kpi_values(rows, definitions, by)
    scored = written(kpi.kpi_status(values, kpi.definitions_frame(spark, definitions), [*by, "error"]), "kpis")
    health = kpi.kpi_health(scored, by)
    write_result(health, os.path.join(output_root(spark, "kpi_scorecard", data_dir), uuid.uuid4().hex), "json")
    return join_null_safe(scored, health.select(*by, "health_score"), by).select(
        *by, "name", "actual", "target", "variance", "variance_pct", "status", "error", "health_score"
    )


# -- hypothesis tests -------------------------------------------------------------


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(utc_session(spark), data_dir).billing_orders


def run_welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order amount of new-conversion orders against other orders, per plan."""
    return stats.welch_ttest(_orders(spark, data_dir), "new_conversion", "amount", ["plan"])


def run_compare_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.compare_groups(_orders(spark, data_dir), "new_conversion", "amount", ["plan"])


def run_paired_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent against delivered messages of each campaign send."""
    sends = Tables(utc_session(spark), data_dir).email_sends.select(
        F.col("sends.sent").alias("sent"), F.col("sends.delivered").alias("delivered")
    )
    return stats.paired_ttest(sends, "sent", "delivered")


def _snapshot_users(m: ChannelModel) -> DataFrame:
    return m.snapshot()


def run_proportion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value share of users without (a) and with (b) the analysis assistant."""
    m = channel_model(spark, data_dir)
    return stats.proportion_ztest(_snapshot_users(m), "analyzer_enabled", "is_high_value")


def run_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independence of current plan (NULL is free) and industry (NULL is unknown)."""
    m = channel_model(spark, data_dir)
    users = _snapshot_users(m).select(
        F.coalesce(F.col("monthly_plan"), F.lit(m.cfg.free_plan)).alias("plan"),
        F.coalesce(F.col("industry"), F.lit("unknown")).alias("industry"),
    )
    return stats.chi_square(users, "plan", "industry")


def run_ab_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    m = channel_model(spark, data_dir)
    return stats.ab_sample_size(channel.free_user_cohorts(m), "converted", ["cohort"])


def run_ab_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment adoption since start: assistant users (treatment) against the rest."""
    m = channel_model(spark, data_dir)
    users = m.with_facts(_snapshot_users(m).select("user_id", "analyzer_enabled"), ["segment"], everyone=True)
    return stats.ab_analysis(users, "analyzer_enabled", "segment")


# -- feature ranking and models ------------------------------------------------------

# Candidate features of the conversion model and their kinds.
NUMERIC_FEATURES = ("seg_actions", "delivered", "journeys")
CATEGORICAL_FEATURES = ("plan", "country")
ALL_FEATURES = ("plan", "seg_actions", "delivered", "journeys", "country")


def conversion_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account with its candidate features and conversion target.

    plan; actions since start (0 if none); deliveries since start (0 if none);
    automation count; snapshot country; target 1 when converted since start.
    """
    m = channel_model(spark, data_dir)
    accounts = m.t.accounts.select("user_id", F.col("primary_plan_type").alias("plan")).dropDuplicates(["user_id"])
    f = m.with_facts(accounts, ["all_actions", "delivered", "journey_count", "converted"], everyone=True)
    f = m.with_snapshot(f, ["country"])
    return f.select(
        "user_id",
        "plan",
        F.coalesce(F.col("all_actions"), F.lit(0)).cast("long").alias("seg_actions"),
        F.coalesce(F.col("delivered"), F.lit(0)).cast("long").alias("delivered"),
        F.coalesce(F.col("journey_count"), F.lit(0)).cast("long").alias("journeys"),
        "country",
        F.col("converted").cast("int").alias("target"),
    )


def conversion_features_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_as_text(conversion_feature_rows(spark, data_dir))


def run_feature_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_quality(conversion_features_text(spark, data_dir), list(ALL_FEATURES))


def run_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_correlation(conversion_features_text(spark, data_dir), list(NUMERIC_FEATURES), "target")


def run_equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = conversion_features_text(spark, data_dir)
    bins = features.equal_width_bins(rows, "user_id", list(NUMERIC_FEATURES))
    return bins.select(F.col("user_id").cast("long").alias("user_id"), "feature", "bin")


def _binned(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = conversion_features_text(spark, data_dir)
    return features.binned_values(
        rows, "user_id", list(NUMERIC_FEATURES) + ["target"], list(CATEGORICAL_FEATURES)
    )


def run_column_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.column_entropy(_binned(spark, data_dir))


def run_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = written(conversion_features_text(spark, data_dir).drop("user_id"), "features")
    return features.mutual_information(features.binned_table(rows, [*NUMERIC_FEATURES, "target"], list(CATEGORICAL_FEATURES)))


def run_rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the conversion features; the ranked features with their components
    are written as JSON records."""
    rows = written(conversion_features_text(spark, data_dir), "features")
    q = features.feature_quality(rows, list(ALL_FEATURES))
    c = features.feature_correlation(rows, list(NUMERIC_FEATURES), "target")
    mi = features.mutual_information(features.binned_table(rows, [*NUMERIC_FEATURES, "target"], list(CATEGORICAL_FEATURES)))
    ranked = features.rank_features(q, c, mi)
    with new_version(spark, data_dir, "feature_ranking", "conversion") as save:
        return save("ranked", ranked).select("feature", "data_type", "composite_score", "rank")


# Profile columns that may predict an account's plan, beside its activity and country.
PLAN_PROFILE = ("country", "industry", "language", "ecomm_level", "analyzer_enabled", "is_high_value")
PLAN_FEATURES_KEPT = 5


def run_plan_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best features for predicting an account's plan, by each scoring method."""
    m = channel_model(spark, data_dir)
    accounts = m.t.accounts.select("user_id", F.col("primary_plan_type").alias("target"))
    known = m.with_snapshot(m.with_facts(accounts, ["all_actions", "delivered", "journey_count"], everyone=True), PLAN_PROFILE)
    counts = {"seg_actions": "all_actions", "delivered": "delivered", "journeys": "journey_count"}
    texts = read_as_text(known.select("target", *PLAN_PROFILE, "user_id", *[F.coalesce(F.col(c), F.lit(0)).alias(n) for n, c in counts.items()]))
    # Blank text is the same as none.
    rows = written(texts.select(*[F.when(~is_blank(c), F.col(c)).alias(c) for c in texts.columns]), "plan-features")
    names = [*counts, *PLAN_PROFILE]
    quality_of = written(features.feature_quality(rows, names), "feature-quality")
    correlation = features.feature_correlation(rows, list(counts), "target")
    binned = features.binned_table(rows, list(counts), [*PLAN_PROFILE, "target"])
    information = written(features.mutual_information(binned), "feature-information")
    ranked = [
        features.rank_features(quality_of, correlation, information, method, PLAN_FEATURES_KEPT).select(
            F.lit(method).alias("method"), "rank", "feature", "data_type", "composite_score"
        )
        for method in features.LEFT_OUT
    ]
    return reduce(DataFrame.unionByName, ranked)


# The month whose revenue is forecast, and the earlier ones that the model learns from.
FORECAST_MONTH = date(2026, 4, 1)
FORECAST_TRAINING = [date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1)]


def run_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the revenue forecast per plan. The model and every customer's
    forecast are written to a folder of this run."""
    t = Tables(utc_session(spark), data_dir)
    history = written(forecast.revenue_history(t.billing_orders, [*FORECAST_TRAINING, FORECAST_MONTH]), "revenue-history")
    due = F.col("month") == F.lit(FORECAST_MONTH)
    model = forecast.fit_revenue_model(history.filter(~due))
    folder = os.path.join(output_root(spark, "revenue_forecast", data_dir), uuid.uuid4().hex)
    model.save(os.path.join(folder, "model"))
    plans = t.accounts.select("user_id", F.col("primary_plan_type").alias("plan"))
    forecasts = model.transform(history.filter(due)).join(plans, "user_id", "left")
    write_result(forecasts.select("user_id", "month", "plan", "y", "last_1", "forecast"), os.path.join(folder, "forecasts"))
    return forecast.forecast_errors(spark.read.parquet(os.path.join(folder, "forecasts")), "plan")


def run_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rule predicting conversion from segment activity (any action since start), per plan."""
    rows = conversion_feature_rows(spark, data_dir).withColumn(
        "prediction", (F.col("seg_actions") > 0).cast("int")
    )
    return features.classifier_metrics(rows, "target", "prediction", "seg_actions", ["plan"])


def run_regressor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """A naive forecast: each user's March revenue predicted by their February revenue."""
    orders = Tables(utc_session(spark), data_dir).billing_orders
    month = F.date_trunc("month", "ordered_at")
    mar = month == F.lit(datetime(2026, 3, 1, tzinfo=timezone.utc))
    feb = month == F.lit(datetime(2026, 2, 1, tzinfo=timezone.utc))
    per_user = (
        orders.filter(mar | feb)
        .groupBy("user_id")
        .agg(
            F.coalesce(F.sum(F.when(mar, F.col("amount"))), F.lit(0.0)).alias("y"),
            F.coalesce(F.sum(F.when(feb, F.col("amount"))), F.lit(0.0)).alias("pred"),
        )
    )
    return features.regressor_metrics(per_user, "y", "pred")


def run_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = Tables(utc_session(spark), data_dir).billing_orders
    return features.numeric_transforms(orders, "order_id", "amount")


def run_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    conns = Tables(utc_session(spark), data_dir).integrations
    return features.time_features(conns, "created_at", ["integration_id", "created_at"])


# -- recipes -------------------------------------------------------------------------

# First month of the growth report.
GROWTH_SINCE = datetime(2025, 6, 1, tzinfo=timezone.utc)
# Daily revenue target and the share of it below which a day is flagged.
DAILY_REVENUE_TARGET = 50000.0
DAILY_REVENUE_RATIO = 0.9
# Country entitlements of the profile viewers: (viewer, country).
COUNTRY_ENTITLEMENTS = (
    ("emea_viewer", "GB"),
    ("emea_viewer", "DE"),
    ("emea_viewer", "FR"),
    ("amer_viewer", "US"),
    ("amer_viewer", "CA"),
)
PROFILE_VIEWER = "emea_viewer"


def run_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipes.monthly_growth(_orders(spark, data_dir), GROWTH_SINCE)


def run_monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipes.monthly_cohort_retention(_orders(spark, data_dir))


def run_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipes.running_totals(_orders(spark, data_dir))


def run_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipes.threshold_alerts(_orders(spark, data_dir), DAILY_REVENUE_TARGET, DAILY_REVENUE_RATIO)


def run_row_level_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = Tables(utc_session(spark), data_dir).monthly_profiles
    grants = spark.createDataFrame(list(COUNTRY_ENTITLEMENTS), "viewer string, value string")
    return recipes.row_level_filter(profiles, grants, PROFILE_VIEWER)


# -- revenue -------------------------------------------------------------------------

# Share of revenue left after the cost of serving it.
GROSS_MARGIN = 0.8


def run_business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(utc_session(spark), data_dir)
    return revenue.business_metrics(
        t.acquisition_spend, t.billing_orders, t.churn_details, t.weekly_activity, GROSS_MARGIN
    )


def run_mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_movements(_orders(spark, data_dir))


def run_acquisition_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(utc_session(spark), data_dir)
    return revenue.acquisition_payback(t.acquisition_spend, t.integrations, t.billing_orders)


def run_revenue_drop_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    m = channel_model(spark, data_dir)
    return revenue.revenue_drop_factors(m.t.billing_orders, m.snapshot())


# -- experiment runs -----------------------------------------------------------------

# Metric and tag of the leaderboard, its length, and how many of its runs are compared.
LEADERBOARD_METRIC = "auc_roc"
LEADERBOARD_TAG = "production"
LEADERBOARD_RUNS = 20
COMPARED_RUNS = 3


def run_run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = Tables(utc_session(spark), data_dir).experiment_runs
    return experiments.run_leaderboard(runs, LEADERBOARD_METRIC, LEADERBOARD_TAG, LEADERBOARD_RUNS)


def run_run_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best runs of the leaderboard side by side."""
    runs = Tables(utc_session(spark), data_dir).experiment_runs
    best = experiments.run_leaderboard(runs, LEADERBOARD_METRIC, LEADERBOARD_TAG, COMPARED_RUNS)
    return experiments.run_compare(runs, [r["run_id"] for r in best.collect()])


# -- streams -------------------------------------------------------------------------


def _stream_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """State and output of a stream, one folder per source folder."""
    return output_root(spark, f"streams/{name}", data_dir)


def run_daily_connections_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the streamed daily connections up to date with every connection file
    available now, then return the maintained table."""
    utc_session(spark)
    rows = incremental.source_stream(spark, data_dir, "integrations.parque[t]", "integrations")
    table = incremental.IncrementalTable(_stream_folder(spark, "daily_connections", data_dir), ["channel", "day"])
    counts = incremental.daily_connection_counts(rows)
    table.run_available(counts)
    return table.read(spark, counts)


def run_first_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the streamed first-activity dates up to date with all activity files
    available now, then return the maintained table."""
    utc_session(spark)
    actions = incremental.source_stream(spark, data_dir, "segment_actions.parque[t]", "segment_actions")
    emails = incremental.source_stream(spark, data_dir, "email_sends.parque[t]", "email_sends")
    table = incremental.IncrementalTable(_stream_folder(spark, "first_activity", data_dir), ["user_id"])
    firsts = incremental.first_activity(actions, emails)
    table.run_available(firsts)
    return table.read(spark, firsts)


def run_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = conversion_feature_rows(spark, data_dir)
    return features.forest_importance(rows, "target", list(NUMERIC_FEATURES), list(CATEGORICAL_FEATURES))


# -- engagement ---------------------------------------------------------------------


def run_email_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.email_engagement(channel_model(spark, data_dir))


def run_churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.churn_reasons(Tables(utc_session(spark), data_dir).churn_details)


def run_activity_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.activity_depth(channel_model(spark, data_dir))


def run_plan_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.plan_migration(channel_model(spark, data_dir))


def run_channel_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.channel_reactivation(channel_model(spark, data_dir))


def run_load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(utc_session(spark), data_dir)
    return engagement.load_delay_profile(
        {"segment_actions": (t.segment_actions, "action_date"), "email_sends": (t.email_sends, "send_date")}
    )


def run_user_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take new and late source rows into the fact table and return it."""
    return day_facts.update_day_facts(Tables(utc_session(spark), data_dir), output_root(spark, "user_day_facts", data_dir))


# -- segments -----------------------------------------------------------------------


def run_metric_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.metric_cube(channel_model(spark, data_dir))


def run_matched_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.matched_lift(channel_model(spark, data_dir))


def run_journey_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.journey_outcomes(channel_model(spark, data_dir))


# -- churn model --------------------------------------------------------------------

# The month that tests the churn model; it learns from earlier months and scores the next.
CHURN_TEST_MONTH = date(2026, 3, 1)
CHURN_SCORED_MONTH = date(2026, 4, 1)


def run_churn_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_model.churn_training_set(Tables(utc_session(spark), data_dir))


def run_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of every account that pays in the scored month. The model and its
    figures on training and test months are written to a folder of this run."""
    rows = written(run_churn_training_set(spark, data_dir), "churn-rows")
    training = rows.filter(F.col("month") < F.lit(CHURN_TEST_MONTH))
    model = retention_model.fit_churn_model(training)
    folder = os.path.join(output_root(spark, "churn_model", data_dir), uuid.uuid4().hex)
    model.save(os.path.join(folder, "model"))
    base_rate = training.agg(F.avg(F.col("churned").cast("double"))).first()[0]
    judged = retention_model.churn_probabilities(model, rows.filter(F.col("month") <= F.lit(CHURN_TEST_MONTH)))
    metrics = retention_model.churn_model_metrics(judged, base_rate, CHURN_TEST_MONTH)
    write_result(metrics, os.path.join(folder, "metrics"), "json")
    latest = rows.filter(F.col("month") == F.lit(CHURN_SCORED_MONTH))
    return retention_model.risk_tenths(retention_model.churn_probabilities(model, latest))
