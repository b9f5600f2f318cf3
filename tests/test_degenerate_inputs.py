"""Empty arms, constant data and JSON results read back."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tallyspark.operators import features, stats
from tallyspark.sources import tables


def test_an_empty_arm_leaves_other_segments_alone(spark):
    rows = [("whole", a, s) for a in (True, False) for s in (True, False, False)] + [("half", False, True), ("half", False, False)]
    df = spark.createDataFrame(rows, "segment string, arm boolean, success boolean")
    z = {r["segment"]: r for r in stats.proportion_ztest(df, "arm", "success", ["segment"]).collect()}
    assert z["half"]["z_statistic"] is None and z["half"]["error"] and z["half"]["trials_a"] == 2
    assert z["whole"]["z_statistic"] == 0.0 and z["whole"]["error"] is None
    ab = {r["segment"]: r for r in stats.ab_analysis(df, "arm", "success", ["segment"]).collect()}
    assert ab["half"]["p_value"] is None and ab["half"]["control_rate"] == 0.5
    assert ab["whole"]["z_statistic"] == 0.0


def test_a_constant_target_has_no_r2(spark):
    df = spark.createDataFrame([(19.99, 20.0)] * 7, "y double, p double")
    row = features.regressor_metrics(df, "y", "p").first()
    assert row["r2"] is None and row["n"] == 7
    varied = features.regressor_metrics(spark.createDataFrame([(1.0, 1.0), (3.0, 2.0)], "y double, p double"), "y", "p").first()
    assert abs(varied["r2"] - 0.5) < 1e-12


def test_a_constant_feature_is_one_bin(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, None, None), (3, 5.0, 2.0)], "id long, same double, other double")
    got = {(r["id"], r["feature"]): r["bin"] for r in features.equal_width_bins(df, "id", ["same", "other"]).collect()}
    assert [got[i, "same"] for i in (1, 2, 3)] == ["bin_0"] * 3
    assert [got[i, "other"] for i in (1, 2, 3)] == ["bin_0", "NA", "bin_9"]


def test_json_results_come_back_whole(spark, tmp_path):
    at = datetime(2026, 1, 2, 3, 4, 5, 678901, timezone.utc)
    df = spark.range(100).select("id", F.lit(at).alias("at")).repartition(3)
    tables.write_result(df, str(tmp_path / "out"), "json")
    back = tables.read_json(spark, str(tmp_path / "out")).select("id", F.col("at").cast("timestamp").alias("at"))
    assert back.count() == 100
    assert back.exceptAll(df).count() == 0
