"""Physical plans: no cartesian products, no Python in the row path, filters at the scan."""

from __future__ import annotations

import tempfile

import pytest

from tallyspark.plans import jobs, weekly

# Queries whose plan is built without writing anything first.
LAZY = [
    name[len("run_"):]
    for name in dir(jobs)
    if name.startswith("run_")
    and name[len("run_"):]
    not in {
        "weekly",
        "weekly_report",
        "weekly_metric_history",
        "export_report_files",
        "profile_dataset",
        "summary_report",
        "kpi_health",
        "rank_features",
        "load_sources",
        "daily_connections_stream",
        "first_activity_stream",
        "forest_importance",
        "rate_bound_checks",
        "quality_summary",
        "threshold_recommendations",
    }
]
# Exact normal and Student-t tails are computed on per-group result rows.
PYTHON_ON_RESULTS = {"compare_groups", "ab_analysis"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_cartesian_product_or_row_level_python(spark, sf0001, name):
    plan = plan_of(getattr(jobs, f"run_{name}")(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ON_RESULTS:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_activity_filters_reach_the_parquet_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df = jobs.run_treatment_lift(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "segment_actions" in line and "PushedFilters" in line]
    assert scans, plan
    assert any("action_date" in s and "StringContains(action_type,segment)" in s for s in scans), scans


def test_only_needed_columns_are_read(spark, sf0001):
    df = jobs.run_product_attachment(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    sms = [line for line in plan.splitlines() if "sms_rollup" in line and "ReadSchema" in line]
    assert sms and all("sent_message_count" not in s and "inbound" not in s for s in sms), sms


def test_activity_of_other_users_is_dropped_before_it_is_aggregated(spark, sf0001):
    plan = plan_of(jobs.run_treatment_lift(spark, sf0001)).splitlines()
    filters = [line for line in plan if "- Filter " in line and ("action_date" in line or "send_date" in line)]
    assert len(filters) == 2 and all("Subquery subquery#" in line for line in filters), filters

    m = jobs.channel_model(spark, sf0001)
    users = {r["user_id"] for r in m.pop_users().collect()}
    kept = {r["user_id"] for r in m.activity(["segment", "email", "became_wau"]).collect()}
    everyone = {r["user_id"] for r in m.activity(["segment", "email", "became_wau"], ["segment", "email", "became_wau"]).collect()}
    assert everyone & users <= kept
    assert len(kept - users) < 0.1 * len(everyone - users)


def test_reports_of_a_weekly_run_do_not_broadcast_users(spark, sf0001):
    m = jobs.channel_model(spark, sf0001).materialize(tempfile.mkdtemp(prefix="run-test-") + "/facts")
    for name in ("plan_tier_metrics", "treatment_lift", "platform_churn", "geography_breakdown"):
        assert "Join" not in plan_of(weekly.REPORTS[name](m)), name  # written with the members
    for name in ("upgrade_rate", "free_to_paid", "plan_distribution", "acquisition_conversion"):
        plan = plan_of(weekly.REPORTS[name](m))
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan, name


def test_each_source_gets_the_population_filter_once(spark, sf0001):
    m = jobs.channel_model(spark, sf0001)
    filters = [line for line in plan_of(m.activity(["segment", "email", "sms", "chat"])).splitlines() if "- Filter " in line and "xxhash64" in line]
    assert len(filters) == 4 and not any("size(Subquery" in line for line in filters), filters
