"""Block-wise prefix sums agree with direct computation, also without reused shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.functions import quantiles
from tallyspark.functions.quantiles import exact_quantiles
from tallyspark.operators.features import classifier_metrics


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_many_distinct_values(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        n = 1_000_000
        df = spark.range(n).select(F.lit("a").alias("g"), ((F.col("id") * 7919) % n).cast("double").alias("v"))
        got = {r["p"]: r["quantile"] for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()}
        assert got == {p: (n - 1) * p for p in (0.25, 0.5, 0.75)}
        # Positives are the even values, each below exactly half of the odd ones above it.
        scored = df.select("g", (F.col("v") % 2 == 0).alias("y"), (F.col("v") > n / 2).alias("p"), "v")
        auc = classifier_metrics(scored, "y", "p", "v", ["g"]).first()["auc_roc"]
        half = n // 2
        assert abs(auc - (half * (half - 1) / 2) / (half * half)) < 1e-9
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_quantiles_of_values_far_apart_and_special_values(spark):
    inf = float("inf")
    groups = {
        "tiny": [5e-324, 1e-300, -1e-300, 0.0, -0.0],
        "wide": [-inf, -1e308, -7.25, -7.24, 1e-9, 3.0, 3.0000001, 1e308],
        "same": [2.5] * 7,
        "one": [-4.0],
        None: [1.0, 2.0, None],
    }
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    got = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, "g", "v", [0.0, 0.3, 0.5]).collect()}
    for g, values in groups.items():
        ordered = sorted(v for v in values if v is not None)
        for p in (0.0, 0.3, 0.5):
            at = (len(ordered) - 1) * p
            low, high = ordered[int(at)], ordered[-int(-at // 1)]
            want = low if low == high else low + (at - int(at)) * (high - low)
            assert got[g, p] == want or (want != want), (g, p)


def test_few_values_are_shuffled_for_exact_quantiles(spark, monkeypatch):
    kept = []
    real = quantiles.among_keys
    monkeypatch.setattr(quantiles, "SENT_RANGES", 0)
    monkeypatch.setattr(quantiles, "among_keys", lambda keys, key: kept.append(real(keys, key)) or kept[-1])
    df = spark.range(400_000).select(F.lit("a").alias("g"), F.exp(F.rand(3) * 20 - 10).alias("v"))
    by_filter = exact_quantiles(df, "g", "v", [0.5]).collect()
    monkeypatch.setattr(quantiles, "SENT_RANGES", 10)
    assert exact_quantiles(df, "g", "v", [0.5]).collect() == by_filter
    number = F.col("v")
    rows = df.withColumn("place", F.xxhash64("g", quantiles.value_range(number)))
    assert 0 < rows.filter(kept[0]).count() < 0.05 * 400_000
