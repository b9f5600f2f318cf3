"""Feature measures, sketches, models and summaries against direct Python on small rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from tallyspark.operators import features, profile, quality, revenue
from tallyspark.sources.tables import read_as_text


def _rows(n=240, seed=4):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        x = rng.randint(0, 20)
        y = 1 if (x > 12 and rng.random() < 0.8) or rng.random() < 0.1 else 0
        plan = rng.choice(["free", "standard", None])
        country = rng.choice(["US", "GB", "DE", "", None])
        out.append((i, x, rng.randint(0, 3), plan, country, y))
    return out


@pytest.fixture(scope="module")
def frame(spark):
    df = spark.createDataFrame(_rows(), "user_id long, x long, k long, plan string, country string, target int")
    return read_as_text(df)


def test_feature_quality_by_hand(spark, frame):
    rows = _rows()
    got = {r["feature"]: r for r in features.feature_quality(frame, ["x", "plan", "country"]).collect()}
    xs = np.array([r[1] for r in rows], dtype=float)
    assert got["x"]["data_type"] == "numeric"
    assert got["x"]["variability"] == pytest.approx(round(min(1.0, xs.std(ddof=1) / abs(xs.mean())), 4))
    countries = [r[4] for r in rows]
    blank = sum(1 for c in countries if c is None or c.strip() == "")
    assert got["country"]["null_rate"] == pytest.approx(round(blank / len(rows), 4))
    r = 3 / (len(rows) - blank)
    assert got["country"]["variability"] == pytest.approx(round(0.1 if r < 0.01 else min(1.0, 5 * r), 4))
    assert got["plan"]["unique_values"] == 2


def test_correlation_and_information_by_hand(spark, frame):
    rows = _rows()
    x = np.array([r[1] for r in rows], dtype=float)
    y = np.array([r[5] for r in rows], dtype=float)
    got = {r["feature"]: r["abs_correlation"] for r in features.feature_correlation(frame, ["x", "k"], "target").collect()}
    assert got["x"] == pytest.approx(round(abs(np.corrcoef(x, y)[0, 1]), 4))

    values = features.binned_values(frame, "user_id", ["x", "target"], ["plan"])
    ent = {r["column_name"]: r["entropy"] for r in features.column_entropy(values).collect()}
    lo, hi = x.min(), x.max()
    bins = ["bin_%d" % min(int(math.floor((v - lo) / ((hi - lo) / 10))), 9) for v in x]
    ybins = ["bin_%d" % (9 if v == 1 else 0) for v in y]

    def h(labels):
        c = Counter(labels)
        n = len(labels)
        return -sum(v / n * math.log2(v / n) for v in c.values())

    assert ent["x"] == pytest.approx(round(h(bins), 4))
    assert ent["plan"] == pytest.approx(round(h([r[3] for r in rows]), 4))
    mi = {r["feature"]: r for r in features.mutual_information(features.binned_table(frame, ["x", "target"], ["plan"])).collect()}
    joint = Counter(zip(bins, ybins))
    px, py = Counter(bins), Counter(ybins)
    n = len(bins)
    expected = sum(c / n * math.log2((c / n) / (px[a] / n * py[b] / n)) for (a, b), c in joint.items())
    assert mi["x"]["mi"] == pytest.approx(round(expected, 4))
    assert mi["x"]["normalized_mi"] == pytest.approx(round(min(1.0, expected / h(ybins)), 4))


def test_rank_features_weights_present_components(spark):
    q = spark.createDataFrame(
        [("a", "numeric", 1.0, 0.5), ("b", "categorical", 0.5, 1.0)],
        "feature string, data_type string, completeness double, variability double",
    )
    c = spark.createDataFrame([("a", 0.2)], "feature string, abs_correlation double")
    m = spark.createDataFrame([("a", 0.1), ("b", 0.3)], "feature string, normalized_mi double")
    got = {r["feature"]: (r["composite_score"], r["rank"]) for r in features.rank_features(q, c, m).collect()}
    a = (0.15 * 1.0 + 0.20 * 0.5 + 0.35 * 0.2 + 0.30 * 0.1) / 1.0
    b = (0.15 * 0.5 + 0.20 * 1.0 + 0.30 * 0.3) / 0.65
    assert got["a"][0] == pytest.approx(round(a, 4)) and got["b"][0] == pytest.approx(round(b, 4))
    assert {v[1] for v in got.values()} == {1, 2} and got["b"][1] == (1 if b > a else 2)


def test_forest_ranks_the_deciding_feature_first(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        x = rng.random() * 10
        rows.append((i, x, rng.random(), rng.choice(["p", "q"]), 1 if x > 5 else 0))
    df = spark.createDataFrame(rows, "user_id long, x double, noise double, plan string, target int")
    got = features.forest_importance(df, "target", ["x", "noise"], ["plan"], trees=20).orderBy("rank").collect()
    assert got[0]["feature"] == "x"
    assert sum(r["importance"] for r in got) == pytest.approx(1.0)
    assert all(r["importance"] >= 0 for r in got)


def test_approximate_quartiles_are_within_rank_bound(spark):
    rng = random.Random(8)
    vals = [rng.randint(0, 1000) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    got = profile.numeric_quantiles_approx({"t.v": df}).first()
    s = sorted(vals)
    n = len(s)
    for p, col in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
        target = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(s) if v == got[col]]
        assert min(abs(r - target) for r in ranks) <= max(1, n // 1000)
    assert got["n"] == n


def test_summary_highlights_and_report(spark):
    rows = [(i, float(1 if i < 19 else 500), "a" if i % 2 else None) for i in range(20)]
    df = spark.createDataFrame(rows, "id long, amount double, plan string")
    s = profile.SummaryReport(df, by="plan")
    hl = {(r["kind"], r["column_name"]) for r in s.highlights().collect()}
    assert ("outlier", "amount") in hl and ("shape", None) in hl and ("outlier", "id") not in hl
    rep = s.report().first()
    assert (rep["total_rows"], rep["total_columns"], rep["numeric_columns"], rep["highlight_count"]) == (20, 3, 2, 2)
    groups = {r["group"]: r["count"] for r in s.group_summary(["amount"]).collect()}
    assert groups == {"a": 10, "Unknown": 10}


def test_report_quality_and_lift_sign_checks(spark):
    summary = spark.createDataFrame([("orbit",)], "name string")
    daily = spark.createDataFrame([(None, date(2026, 1, 1)), ("orbit", date(2026, 1, 1))], "channel string, day date")
    got = {r["name"]: (r["status"], r["observed"]) for r in quality.report_quality_checks(summary, daily).collect()}
    assert got == {"channel_summary_rows": ("warn", 1.0), "daily_connections_nulls": ("warn", 0.5)}
    empty = spark.createDataFrame([], "channel string, day date")
    r = {x["name"]: x for x in quality.report_quality_checks(summary, empty).collect()}["daily_connections_nulls"]
    assert r["observed"] is None and r["status"] == "warn"
    contrast = spark.createDataFrame(
        [("segment_lift", 1.0, 1.0, 1.2), ("email_lift", 1.0, 1.0, 0.0), ("free_to_paid", 0.0, 0.0, -3.0)],
        "comparison string, a double, b double, result double",
    )
    signs = {r["comparison"]: r["status"] for r in quality.lift_sign_checks(contrast).collect()}
    assert signs == {"segment_lift": "pass", "email_lift": "warn"}


def test_an_account_that_left_is_no_customer_of_later_months(spark):
    orders = spark.createDataFrame(
        [(10, 1, datetime(2026, 1, 5), True, "standard", 100.0, 1), (11, 2, datetime(2026, 1, 6), True, "standard", 50.0, 1),
         (12, 2, datetime(2026, 2, 6), False, "standard", 50.0, 32), (13, 2, datetime(2026, 3, 6), False, "standard", 50.0, 60)],
        "order_id long, user_id long, ordered_at timestamp, new_conversion boolean, plan string, amount double, days_from_signup_to_order long",
    )
    churn = spark.createDataFrame(
        [(1, date(2026, 1, 20)), (2, date(2026, 3, 20)), (3, date(2026, 3, 21))], "user_id long, churned_at date"
    )
    weekly = spark.createDataFrame([(1, date(2026, 2, 1), 3), (2, date(2026, 2, 8), 4)], "user_id long, week date, active_days long")
    spend = spark.createDataFrame(
        [(1, date(2026, 1, 2), 30.0, 10), (1, date(2026, 1, 2), 30.0, 10)], "entry_id long, day date, amount double, visitors long"
    )
    rows = revenue.business_metrics(spend, orders, churn, weekly, gross_margin=0.5).collect()
    jan, feb, mar = sorted(rows, key=lambda r: r["month"])
    assert (jan["cac"], jan["conversion_rate"], jan["mrr"], jan["churn_rate"]) == (15.0, 20.0, 150.0, None)
    assert feb["dau_mau"] == 7 / 28 / 2
    assert (feb["churn_rate"], feb["ltv"]) == (0.0, None)
    assert (mar["churn_rate"], mar["ltv"]) == (100.0, 25.0)


def test_export_job_writes_readable_files(spark, sf0001):
    from tallyspark.plans import jobs

    counts = {r["result"]: r["rows"] for r in jobs.run_export_report_files(spark, sf0001).collect()}
    assert len(counts) == 23
    m = jobs.channel_model(spark, sf0001)
    assert counts["daily_connections"] == jobs.channel.daily_connections(m).count()
    root = jobs.Versions(spark, os.path.join(jobs.output_root(spark, "exports", sf0001), "as_of=2026-04-15")).current()
    csv = spark.read.option("header", True).csv(os.path.join(root, "churn_timing", "csv"))
    assert csv.count() == counts["churn_timing"]
    assert all(isinstance(v, (str, type(None))) for v in csv.first().asDict().values())


def test_no_correlation_with_a_target_that_is_mostly_text(spark):
    # Of ten rows, eight targets are numbers: not more than 80%.
    rows = [(str(i), str(i * i) if i < 8 else "none") for i in range(10)]
    frame = spark.createDataFrame(rows, "x string, target string")
    assert features.feature_correlation(frame, ["x"], "target").count() == 0
    assert features.feature_correlation(frame.filter("x < 9"), ["x"], "target").count() == 1
