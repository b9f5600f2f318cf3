"""The churn model on held-out months, and its risk tenths."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tallyspark.operators import retention_model
from tallyspark.plans import jobs


def test_tenths_are_even_and_in_order(spark):
    scored = spark.range(23).select(
        F.col("id").alias("user_id"), F.lit("standard").alias("plan"), (F.floor(F.col("id") / 2) / 20).alias("churn_probability")
    )
    rows = sorted(retention_model.risk_tenths(scored).collect(), key=lambda r: (-r["churn_probability"], r["user_id"]))
    sizes = [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert [r["risk_decile"] for r in rows] == [t + 1 for t, n in enumerate(sizes) for _ in range(n)]


def test_every_paying_account_gets_a_calibrated_risk(spark, sf001):
    known = jobs.run_churn_training_set(spark, sf001)
    paying = known.filter(F.col("month") == F.lit(jobs.CHURN_SCORED_MONTH)).count()
    rows = jobs.run_churn_risk(spark, sf001).collect()
    assert len({r["user_id"] for r in rows}) == len(rows) == paying
    assert all(0 <= r["churn_probability"] <= 1 for r in rows)
    rate = known.filter(F.col("month") < F.lit(jobs.CHURN_TEST_MONTH)).agg(F.avg(F.col("churned").cast("double"))).first()[0]
    assert rate / 2 <= sum(r["churn_probability"] for r in rows) / len(rows) <= 2 * rate


def test_nobody_is_predicted_to_leave_if_nobody_ever_left(spark):
    rows = spark.createDataFrame([(date(2026, m, 1), False, p) for m in (1, 3) for p in (0.0, 0.1)], "month date, churned boolean, churn_probability double")
    metrics = retention_model.churn_model_metrics(rows, 0.0, date(2026, 3, 1)).collect()
    assert len(metrics) == 4 and all(r["accuracy"] == 1.0 for r in metrics)
