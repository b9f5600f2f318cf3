"""Headlines per industry, plan predictors, the revenue forecast and the
account-day facts, against simpler computations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.shared import written
from tallyspark.operators import channel, day_facts, headlines, insights
from tallyspark.operators.population import ChannelModel
from tallyspark.plans import jobs
from tallyspark.sources.tables import Tables

from .helpers import rows_of_spark


def test_a_group_reads_like_a_report_on_its_users_alone(spark, sf001):
    m = jobs.channel_model(spark, sf001)
    rows = {r["industry"]: r for r in jobs.run_industry_headlines(spark, sf001).collect()}
    assert None in rows and len(rows) > 2
    for industry in (None, next(i for i in sorted(filter(None, rows)))):
        users = m.snapshot().filter(F.col("industry").isNotNull())
        if industry is not None:
            users = users.filter(F.col("industry") == industry)
        how = "left_anti" if industry is None else "left_semi"
        names = ("integrations", "accounts", "monthly_profiles", "billing_orders", "segment_actions", "email_sends", "churn_details")
        alone = ChannelModel(Tables.of(spark, {n: m.t[n].join(users.select("user_id"), "user_id", how) for n in names}))
        paid = channel.free_to_paid(alone)
        contrast = insights.cohort_contrast(
            channel.treatment_lift(alone), channel.retention_by_behavior(alone), channel.upgrade_rate(alone), paid
        )
        want = insights.headline_metrics(contrast, channel.daily_connections(alone), paid, None, m.cfg).first()
        for name in insights.HEADLINE_COLUMNS:
            assert rows[industry][name] == pytest.approx(want[name], abs=1e-9), (industry, name)


def test_forecast_beats_the_last_month(spark, sf001):
    rows = jobs.run_revenue_forecast(spark, sf001).collect()
    assert sum(r["customers"] * r["model_rmse"] ** 2 for r in rows) < sum(r["customers"] * r["naive_rmse"] ** 2 for r in rows)
    assert all((r["model_r2"] is None) == (r["naive_r2"] is None) for r in rows)


def test_a_text_target_has_no_correlation(spark, sf0001):
    rows = jobs.run_plan_predictors(spark, sf0001).collect()
    by_method = {k: [tuple(r)[1:] for r in rows if r["method"] == k] for k in ("all", "mutual_info", "correlation")}
    assert by_method["all"] == by_method["mutual_info"]
    assert [len(v) for v in by_method.values()] == [5, 5, 5]


def test_late_rows_change_only_their_days(spark, sf0001, tmp_path):
    t = jobs.channel_model(spark, sf0001).t
    late = F.col("order_id") % 50 == 0
    folder = str(tmp_path / "facts")
    first = written(day_facts.update_day_facts(t.replace(billing_orders=t.billing_orders.filter(~late)), folder), "first")
    second = written(day_facts.update_day_facts(t, folder), "second")
    assert rows_of_spark(second) == rows_of_spark(day_facts.day_facts(t))
    touched = t.billing_orders.filter(late).select("user_id", F.to_date("ordered_at").alias("day"))
    assert second.exceptAll(first).join(touched, ["user_id", "day"], "left_anti").isEmpty()
    files = sorted(p.name for p in tmp_path.rglob("*.parquet"))
    day_facts.update_day_facts(t, folder)
    assert files == sorted(p.name for p in tmp_path.rglob("*.parquet"))


def test_facts_of_withdrawn_months_are_gone(spark, sf0001, tmp_path):
    t = jobs.channel_model(spark, sf0001).t
    day_facts.update_day_facts(t, str(tmp_path / "facts"))
    kept = {name: t[name].filter(day < "2026-02-01") for name, (day, _) in day_facts._sources("segment").items()}
    fewer = t.replace(**kept)
    assert rows_of_spark(day_facts.update_day_facts(fewer, str(tmp_path / "facts"))) == rows_of_spark(day_facts.day_facts(fewer))


def test_comparisons_and_rules_by_group_equal_those_of_each_group_alone(spark):
    # Report rows made up for two groups; the second lacks a cohort.
    lifts = spark.createDataFrame([("x", "with_analyzer", 40.0, 9.0), ("x", "without_analyzer", 10.0, 3.0), ("y", "with_analyzer", 5.0, 5.0)], "g string, cohort string, segment_pct double, email_pct double")
    left = spark.createDataFrame([("x", "no_segment_activity", 20.0), ("x", "segment_creators", 5.0), ("y", "segment_creators", 1.0)], "g string, behavior string, disconnect_pct double")
    up = spark.createDataFrame([("x", "active_segmenters", 3.0), ("x", "non_segmenters", 1.0), ("y", "non_segmenters", 1.0)], "g string, cohort string, upgrade_rate double")
    paid = spark.createDataFrame([("x", "in_pop", 2.0), ("y", "in_pop", 7.0)], "g string, cohort string, conversion_rate double")
    together = insights.cohort_contrast(lifts, left, up, paid, ["g"])
    metrics = together.groupBy("g").pivot("comparison").agg(F.first("result")).withColumns({"daily_adds": F.lit(50.0), "paid_conversion": F.lit(9.0)})
    fired = insights.threshold_recommendations(metrics, by=["g"])
    for g in "xy":
        own = F.col("g") == g
        alone = insights.cohort_contrast(*(report.filter(own) for report in (lifts, left, up, paid)))
        assert rows_of_spark(together.filter(own).drop("g")) == rows_of_spark(alone)
        assert rows_of_spark(fired.filter(own).drop("g")) == rows_of_spark(insights.threshold_recommendations(metrics.filter(own)))
