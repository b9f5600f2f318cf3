"""Derived results and quality checks on small literal report rows."""

from __future__ import annotations

from datetime import date

from tallyspark.config import ReportConfig
from tallyspark.operators import insights, quality


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_funnel_dropoff_picks_largest_positive_drop(spark):
    funnel = spark.createDataFrame(
        [("a", 10, 55.0, 40.0, 30.0, 5.0), ("b", 10, 90.0, 85.0, 20.0, 5.0), ("c", 10, 100.0, 100.0, 100.0, None),
         ("d", 10, 80.0, 60.0, None, 1.0)],
        "channel string, connected long, wau_rate double, email_30d_rate double, segment_30d_rate double, automation_rate double",
    )
    got = dict(rows(insights.funnel_dropoff(funnel), "channel", "biggest_dropoff"))
    assert got == {"a": "connection_to_wau", "b": "email_to_segment", "c": "none", "d": "email_to_segment"}


def test_funnel_dropoff_ties_go_to_the_earlier_stage(spark):
    funnel = spark.createDataFrame(
        [("t", 1, 80.0, 60.0, 40.0, 0.0)],
        "channel string, connected long, wau_rate double, email_30d_rate double, segment_30d_rate double, automation_rate double",
    )
    assert rows(insights.funnel_dropoff(funnel), "biggest_dropoff") == [("connection_to_wau",)]


def test_feature_lift_ranking_orders_and_handles_zero_baseline(spark):
    fc = spark.createDataFrame(
        [("x", 20.0, 5.0), ("y", 15.0, 10.0), ("z", 0.0, 0.0), ("w", None, 4.0)],
        "feature string, conversion_rate_with double, conversion_rate_without double",
    )
    got = rows(insights.feature_lift_ranking(fc).orderBy("rank"), "feature", "lift", "rank")
    assert got == [("z", float("inf"), 1), ("x", 4.0, 2), ("y", 1.5, 3), ("w", 0.0, 4)]


def test_stacking_effect_is_relative_to_lowest_count_present(spark):
    st = spark.createDataFrame([(1, 5, 20.0), (2, 5, 40.0), (4, 5, 65.0)], "product_count int, users long, wau_pct double")
    got = rows(insights.stacking_effect(st).orderBy("product_count"), "product_count", "incremental_wau")
    assert got == [(1, 0.0), (2, 20.0), (4, 45.0)]


def test_retention_rates_drop_empty_cohorts(spark):
    c = spark.createDataFrame(
        [("orbit", date(2026, 1, 4), 257, 200, 40, 0, 0, 0, 0), ("orbit", date(2026, 1, 11), 0, 0, 0, 0, 0, 0, 0)],
        "channel string, cohort_week date, cohort_size long, week_0 long, week_1 long, week_2 long, week_4 long, week_8 long, week_12 long",
    )
    got = rows(insights.retention_rates(c), "cohort_week", "week_0_pct", "week_1_pct")
    assert got == [(date(2026, 1, 4), 77.8, 15.6)]


def test_churn_windows(spark):
    t = spark.createDataFrame(
        [("orbit", 28, 5, 10, 8, 5, None), ("lumen", 0, 0, 0, 0, 0, None)],
        "channel string, total_churned long, churned_week1 long, churned_month1 long, churned_month2 long, churned_after_60d long, avg_days_to_churn double",
    )
    got = rows(insights.churn_windows(t), "channel", "week1_pct", "avg_days")
    assert got == [("orbit", 17.9, 0.0)]


def test_cohort_contrast_reads_missing_cohorts_as_zero(spark):
    tl = spark.createDataFrame([("with_analyzer", 10, 60.0, 30.0), ("without_analyzer", 10, 20.0, 0.0)],
                               "cohort string, users long, segment_pct double, email_pct double")
    rb = spark.createDataFrame([("no_segment_activity", 5, 1.0, 40.0)], "behavior string, users long, churn_pct double, disconnect_pct double")
    up = spark.createDataFrame([], "cohort string, total long, upgraded_premium long, upgrade_rate double")
    fp = spark.createDataFrame([("in_pop", 10, 1, 10.0), ("with_analyzer", 10, 2, 12.5)],
                               "cohort string, free_users long, converted long, conversion_rate double")
    got = {r["comparison"]: (r["a"], r["b"], r["result"]) for r in insights.cohort_contrast(tl, rb, up, fp).collect()}
    assert got == {
        "segment_lift": (60.0, 20.0, 3.0),
        "email_lift": (30.0, 0.0, 0.0),
        "disconnect_reduction": (40.0, 0.0, 100.0),
        "upgrade_multiplier": (0.0, 0.0, 0.0),
        "free_to_paid": (12.5, 10.0, 2.5),
    }


def test_threshold_recommendations_order(spark):
    h = spark.createDataFrame(
        [(2.5, 1.0, 25.0, 3.0, 12.0, 2.0)],
        "segment_lift double, email_lift double, disconnect_reduction double, upgrade_multiplier double, daily_adds double, paid_conversion double",
    )
    got = rows(insights.threshold_recommendations(h).orderBy("position"), "rule", "priority", "position")
    assert got == [
        ("paid_conversion", "critical", 1),
        ("segment_lift", "high", 2),
        ("daily_adds", "high", 3),
        ("upgrade_multiplier", "medium", 4),
        ("disconnect_reduction", "medium", 5),
    ]


def test_missing_metrics_fire_below_rules(spark):
    h = spark.createDataFrame(
        [(None, None, None, None, None, None)],
        "segment_lift double, email_lift double, disconnect_reduction double, upgrade_multiplier double, daily_adds double, paid_conversion double",
    )
    assert rows(insights.threshold_recommendations(h).orderBy("position"), "rule") == [("paid_conversion",), ("daily_adds",)]


def test_benchmark_scorecard_ties_go_to_benchmark(spark):
    cfg = ReportConfig(benchmarks={"scale": 3.0, "engagement": 50.0, "top_attachment": 25.0})
    summary = spark.createDataFrame([("orbit", 2), ("Orbit", 1), ("lumen", 9)], "name string, total_connections long")
    eng = spark.createDataFrame([("orbit", None, 4, 2), ("orbit", "x", 4, 2)], "channel string, monthly_plan string, total_users long, wau_users long")
    att = spark.createDataFrame([("lumen", 40.0)], "channel string, automation_pct double")
    got = {r["dimension"]: (r["ours"], r["delta"], r["leader"]) for r in insights.benchmark_scorecard(summary, eng, att, cfg).collect()}
    assert got == {"scale": (3.0, 0.0, "benchmark"), "engagement": (50.0, 0.0, "benchmark"), "top_attachment": (0.0, -25.0, "benchmark")}


def test_daily_adds_counts_missing_days_as_zero(spark):
    cfg = ReportConfig(as_of=date(2026, 4, 15))
    daily = spark.createDataFrame(
        [("orbit", date(2026, 4, 15), 7), ("Orbit", date(2026, 4, 9), 7), ("orbit", date(2026, 4, 8), 100), ("lumen", date(2026, 4, 15), 50)],
        "channel string, day date, connections long",
    )
    assert insights.daily_adds(daily, cfg).first()["daily_adds"] == 2.0


def test_row_count_and_null_rate_checks(spark):
    big = spark.range(5000)
    small = spark.range(500)
    assert quality.check_row_count(big, "big").first()["status"] == "pass"
    assert quality.check_row_count(small, "small").first()["status"] == "warn"
    df = spark.createDataFrame([("a", None), ("", None), (None, None)], "c string, d string")
    got = {r["column_name"]: (r["status"], round(r["observed"], 4)) for r in quality.check_null_rates(df, "t").collect()}
    assert got == {"c": ("warn", 0.3333), "d": ("warn", 1.0)}
    empty = spark.createDataFrame([], "c string")
    r = quality.check_null_rates(empty, "e").first()
    assert r["observed"] is None and r["status"] == "warn"


def test_week_over_week_compares_with_the_calendar_week_before(spark):
    daily = spark.createDataFrame(
        [("orbit", date(2026, 1, 4), 10), ("Orbit", date(2026, 1, 5), 10), ("orbit", date(2026, 1, 11), 10),
         ("orbit", date(2026, 1, 25), 4)],
        "channel string, day date, connections long",
    )
    got = rows(quality.week_over_week_check(daily).orderBy("week"), "week", "value", "previous", "change", "status")
    assert got == [
        (date(2026, 1, 4), 20, 0, None, "pass"),
        (date(2026, 1, 11), 10, 20, 0.5, "pass"),
        (date(2026, 1, 25), 4, 0, None, "pass"),
    ]


def test_count_consistency_missing_side_warns(spark):
    a = spark.createDataFrame([("orbit", 5), ("lumen", 3)], "channel string, connected long")
    b = spark.createDataFrame([("orbit", 5)], "channel string, total long")
    got = dict(rows(quality.count_consistency_check(a, b), "channel", "status"))
    assert got == {"orbit": "pass", "lumen": "warn"}


def test_rate_bounds_fail_outside_0_100(spark):
    df = spark.createDataFrame([(1, 50.0, 101.0, None)], "n long, a_pct double, b_rate double, pct double")
    got = {r["column_name"]: (r["status"], r["observed_max"]) for r in quality.check_rate_bounds(df, "r").collect()}
    assert got == {"a_pct": ("pass", 50.0), "b_rate": ("fail", 101.0), "pct": ("pass", None)}


def test_quality_summary_text(spark):
    def checks(*statuses):
        return spark.createDataFrame([(s,) for s in statuses], "status string")

    r = quality.quality_summary(checks("pass", "pass")).first()
    assert (r["passed"], r["summary"]) == (True, "All checks passed")
    r = quality.quality_summary(checks("pass", "warn", "warn"), checks("fail")).first()
    assert (r["checks"], r["failures"], r["warnings"], r["passed"], r["summary"]) == (4, 1, 2, False, "1 failed, 2 warnings")
    r = quality.quality_summary(checks("warn")).first()
    assert (r["passed"], r["summary"]) == (True, "1 warnings")
