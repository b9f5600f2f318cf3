"""Tests, model metrics and running totals against brute-force Python on small rows."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tallyspark.functions.distributions import student_t_two_sided
from tallyspark.operators import features, recipes, stats


def test_welch_ttest_matches_numpy(spark):
    rng = random.Random(3)
    data = [("p", True, rng.gauss(10, 2)) for _ in range(40)] + [("p", False, rng.gauss(9, 3)) for _ in range(35)]
    data += [("q", True, 1.0), ("q", False, 2.0), ("q", False, 3.0)]  # one value on side a: insufficient
    data += [("p", None, 100.0), ("p", True, None)]  # incomplete rows are not units
    df = spark.createDataFrame(data, "plan string, flag boolean, amount double")
    got = {r["plan"]: r for r in stats.welch_ttest(df, "flag", "amount", ["plan"]).collect()}
    a = np.array([x for p, f, x in data if p == "p" and f is True and x is not None])
    b = np.array([x for p, f, x in data if p == "p" and f is False and x is not None])
    va, vb = a.var(ddof=1), b.var(ddof=1)
    se = math.sqrt(va / len(a) + vb / len(b))
    t = (a.mean() - b.mean()) / se
    dof = (va / len(a) + vb / len(b)) ** 2 / ((va / len(a)) ** 2 / (len(a) - 1) + (vb / len(b)) ** 2 / (len(b) - 1))
    r = got["p"]
    assert r["n_a"] == len(a) and r["n_b"] == len(b)
    assert r["t_statistic"] == pytest.approx(round(t, 4), abs=1e-9)
    assert r["df"] == pytest.approx(round(dof, 2), abs=1e-9)
    phi = 0.5 * math.erfc(-abs(t) / math.sqrt(2))
    assert r["p_value"] == pytest.approx(2 * (1 - phi), abs=1e-6)
    assert r["error"] is None
    assert got["q"]["error"] == "insufficient data" and got["q"]["t_statistic"] is None


def test_paired_ttest_drops_incomplete_pairs(spark):
    rows = [(10, 8), (12, 9), (7, 7), (20, 11), (None, 3), (5, None), (9, 4)]
    df = spark.createDataFrame(rows, "a long, b long")
    r = stats.paired_ttest(df, "a", "b").first()
    d = np.array([a - b for a, b in rows if a is not None and b is not None], dtype=float)
    assert r["n_pairs"] == 5
    assert r["mean_difference"] == pytest.approx(round(d.mean(), 4))
    assert r["t_statistic"] == pytest.approx(round(d.mean() / (d.std(ddof=1) / math.sqrt(5)), 4))
    assert r["df"] == 4


def test_chi_square_matches_dense_grid(spark):
    rng = random.Random(5)
    cells = [(rng.choice("abc"), rng.choice("xyzw")) for _ in range(300)] + [("d", "x")]
    df = spark.createDataFrame(cells, "r string, c string")
    got = stats.chi_square(df, "r", "c").first()
    rows_ = sorted({r for r, _ in cells})
    cols_ = sorted({c for _, c in cells})
    obs = np.array([[sum(1 for x in cells if x == (r, c)) for c in cols_] for r in rows_], dtype=float)
    n = obs.sum()
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / n
    chi2 = ((obs - exp) ** 2 / exp).sum()
    assert got["chi2_statistic"] == pytest.approx(round(chi2, 4), abs=1e-9)
    assert got["df"] == (len(rows_) - 1) * (len(cols_) - 1)
    assert got["n"] == 301
    assert got["cramers_v"] == pytest.approx(round(math.sqrt(chi2 / (n * (min(obs.shape) - 1))), 4), abs=1e-9)


def test_compare_groups_exact_t(spark):
    a = [5.0, 6.0, 7.0, 8.0, 9.0]
    b = [4.0, 4.5, 5.0, 6.5]
    df = spark.createDataFrame([("p", True, x) for x in a] + [("p", False, x) for x in b], "plan string, f boolean, v double")
    r = stats.compare_groups(df, "f", "v", ["plan"]).first()
    na, nb = len(a), len(b)
    sp2 = ((na - 1) * np.var(a, ddof=1) + (nb - 1) * np.var(b, ddof=1)) / (na + nb - 2)
    t = (np.mean(a) - np.mean(b)) / math.sqrt(sp2 * (1 / na + 1 / nb))
    assert r["t_statistic"] == pytest.approx(t)
    assert r["p_value"] == pytest.approx(student_t_two_sided(t, na + nb - 2))
    assert r["cohens_d"] == pytest.approx((np.mean(a) - np.mean(b)) / math.sqrt((np.var(a) + np.var(b)) / 2))


def test_proportion_and_ab_analysis(spark):
    units = [(False, True)] * 30 + [(False, False)] * 70 + [(True, True)] * 45 + [(True, False)] * 55 + [(None, True)] * 9
    df = spark.createDataFrame(units, "arm boolean, ok boolean")
    z = stats.proportion_ztest(df, "arm", "ok").first()
    assert (z["successes_a"], z["trials_a"], z["successes_b"], z["trials_b"]) == (30, 100, 45, 100)
    assert z["lift"] == 0.5
    ab = stats.ab_analysis(df, "arm", "ok").first()
    p = 75 / 200
    se = math.sqrt(p * (1 - p) * (2 / 100))
    assert ab["z_statistic"] == pytest.approx((0.45 - 0.30) / se)
    assert ab["p_value"] == pytest.approx(math.erfc(abs((0.45 - 0.30) / se) / math.sqrt(2)))


def test_ab_sample_size(spark):
    df = spark.createDataFrame([("c", True)] * 10 + [("c", False)] * 90 + [("d", False)] * 5, "cohort string, s boolean")
    got = {r["cohort"]: r["required_per_variant"] for r in stats.ab_sample_size(df, "s", ["cohort"]).collect()}
    p = 0.1
    expected = math.ceil(2 * p * (1 - p) * (1.959963985 + 0.841621234) ** 2 / (p * 0.1) ** 2)
    assert got == {"c": expected, "d": None}


def test_classifier_auc_matches_all_pairs(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["x", None]), rng.random() < 0.3, rng.choice([0, 1, 1, 2, 5])) for _ in range(200)]
    df = spark.createDataFrame(
        [(g, int(y), int(s > 0), s) for g, y, s in rows], "g string, y int, pred int, score int"
    )
    got = {r["g"]: r for r in features.classifier_metrics(df, "y", "pred", "score", ["g"]).collect()}
    for g in ("x", None):
        sub = [(int(y), s) for gg, y, s in rows if gg == g]
        pos = [s for y, s in sub if y == 1]
        neg = [s for y, s in sub if y == 0]
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert got[g]["auc_roc"] == pytest.approx(wins / (len(pos) * len(neg)))
        tp = sum(1 for y, s in sub if y == 1 and s > 0)
        assert got[g]["recall"] == pytest.approx(tp / len(pos))


def test_running_totals_with_a_hot_key_across_partitions(spark):
    rng = random.Random(2)
    base = datetime(2026, 1, 1)
    rows = []
    oid = 0
    for user, n in ((1, 400), (2, 7), (3, 1), (None, 5)):
        for _ in range(n):
            oid += 1
            ts = base + timedelta(hours=rng.randint(0, 50))  # many orders share an instant
            amount = None if rng.random() < 0.1 else float(rng.randint(-5, 50))
            rows.append((oid, user, ts, amount))
    df = spark.createDataFrame(rows, "order_id long, user_id long, ordered_at timestamp, amount double")
    got = {r["order_id"]: (r["running_total"], r["prev_amount"]) for r in recipes.running_totals(df, partitions=6).collect()}
    for oid_, user, ts, amount in rows:
        mine = [r for r in rows if r[1] == user]
        upto = [r[3] for r in mine if r[2] <= ts and r[3] is not None]
        expected_total = sum(upto) if upto else None
        order = sorted(mine, key=lambda r: (r[2], r[0]))
        i = order.index((oid_, user, ts, amount))
        expected_prev = order[i - 1][3] if i > 0 else None
        assert got[oid_] == (expected_total, expected_prev), oid_


def test_equal_width_bins_put_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([("1", "0", "5"), ("2", "10", "5"), ("3", "5", "5"), ("4", None, "5")], "id string, x string, k string")
    got = {(r["id"], r["feature"]): r["bin"] for r in features.equal_width_bins(df, "id", ["x", "k"]).collect()}
    assert got[("1", "x")] == "bin_0" and got[("2", "x")] == "bin_9" and got[("3", "x")] == "bin_5"
    assert got[("4", "x")] == "NA" and got[("1", "k")] == "bin_0"


def test_numeric_transforms_right_closed_bins(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 2.0), (3, 10.0), (4, 4.0), (5, None), (6, -2.0)], "id long, amount double")
    got = {r["id"]: r for r in features.numeric_transforms(df, "id", "amount").collect()}
    # min -2, max 10, step 2.4: edges 0.4, 2.8, 5.2, 7.6; 2.0 -> bin 1, 4.0 -> bin 2.
    assert [got[i]["amount_binned"] for i in (6, 1, 2, 4, 3, 5)] == [0, 0, 1, 2, 4, None]
    assert got[6]["amount_log"] is None and got[6]["amount_sqrt"] == 0.0


def test_exact_quantiles_match_numpy_with_a_dominant_group(spark):
    from tallyspark.functions.quantiles import exact_quantiles

    rng = random.Random(9)
    rows = [("big", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [("small", v) for v in (3.0, 1.0, 2.0, 10.0)]
    rows += [("one", 7.0), ("nulls", None), (None, 4.0), (None, 6.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, "g", "v", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    for g in ("big", "small", "one", None):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for p in (0.0, 0.25, 0.5, 0.75, 1.0):
            assert got[(g, p)] == pytest.approx(np.quantile(vals, p)), (g, p)
    assert not any(k[0] == "nulls" for k in got)


def test_chi_square_keeps_null_categories(spark):
    cells = [("a", "x")] * 5 + [(None, "x")] * 3 + [("a", None)] * 2 + [(None, None)] * 4
    df = spark.createDataFrame(cells, "r string, c string")
    got = stats.chi_square(df, "r", "c").first()
    assert got["n"] == 14 and got["df"] == 1
    obs = np.array([[5, 2], [3, 4]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    assert got["chi2_statistic"] == pytest.approx(round(((obs - exp) ** 2 / exp).sum(), 4), abs=1e-9)


def test_auc_with_a_continuous_score_spread_over_partitions(spark):
    rng = random.Random(21)
    rows = [("big" if i % 10 else None, int(rng.random() < 0.4), rng.random()) for i in range(600)]
    rows += [("tie", 1, 0.5), ("tie", 0, 0.5), ("tie", 0, 0.1)]
    df = spark.createDataFrame([(g, y, int(s > 0.5), s) for g, y, s in rows], "g string, y int, pred int, score double")
    got = {r["g"]: r["auc_roc"] for r in features.classifier_metrics(df, "y", "pred", "score", ["g"]).collect()}
    for g in ("big", None, "tie"):
        pos = [s for gg, y, s in rows if gg == g and y == 1]
        neg = [s for gg, y, s in rows if gg == g and y == 0]
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)))
