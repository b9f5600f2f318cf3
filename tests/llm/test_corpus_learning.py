"""Hard negatives, source differences and quality scores, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import hard_negatives, quality, queries, source_audit

from ..helpers import assert_same_rows, duck


def mined_by_hand(rows, positives, negatives, low, high):
    """Hard negatives of the even keys among (key, vector, label) rows."""
    usable = {(k, tuple(v), n) for k, v, n in rows if None not in (k, v, n) and all(x is not None and math.isfinite(x) for x in v)}
    points = [(k, [math.floor(256 * x) for x in v], n) for k, v, n in usable]
    found = set()
    for a, va, na in points:
        if a % 2:
            continue
        scores = sorted({(-sum(x * y for x, y in zip(va, v)), k, n == na) for k, v, n in points if k != a})
        for s, p, _ in [x for x in scores if x[2]][:positives]:
            near = [(t, k) for t, k, alike in scores if not alike and low * -s <= 100 * -t <= high * -s][:negatives]
            found |= {(a, p, i, k, -s, -t) for i, (t, k) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("size", [1.0, 1e3, 1e6])
def test_hard_negatives_equal_brute_force(spark, size):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(-3, 9, 4) / 8 * size).tolist(), int(rng.integers(0, 3))) for i in range(90)]
    rows += [rows[4], rows[7], (200, [0.1, 0.2, 0.3], 1), (201, [0.0] * 4, 0), (202, [], 0)]  # repeated, short, zero and empty vectors
    rows += [(None, [1.0] * 4, 0), (203, None, 0), (204, [1.0] * 4, None), (205, [1.0, None, 1.0, 1.0], 0), (206, [float("nan")] * 4, 0), (208, [float("inf")] * 4, 0)]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows], "id long, point array<double>, place int, anchor int, score int")
    found = hard_negatives.mine_hard_negatives(table, "id", "point", "place", F.col("id") % 2 == 0, 3, 4)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == mined_by_hand(rows, 3, 4, 30, 90)


def test_hard_negatives_do_not_depend_on_how_anchors_are_dealt(spark, monkeypatch):
    rng = np.random.default_rng(6)
    table = spark.createDataFrame([(i, rng.random(8).tolist(), i % 5) for i in range(200)], "id long, point array<float>, label int").repartition(7)

    def mined():
        return sorted(map(tuple, hard_negatives.mine_hard_negatives(table, "id", "point", "label", F.col("id") < 40).collect()))

    want = mined()
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 9)
    monkeypatch.setattr(hard_negatives, "BLOCK", 3)
    assert mined() == want
    assert hard_negatives.mine_hard_negatives(table.limit(0), "id", "point", "label", F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table, "id", "point", "label", F.lit(None).cast("boolean")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_differences_match_reference_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(queries.source_differences(spark, data_dir), duck(data_dir), queries.source_differences_sql())


def test_terms_of_all_lengths_are_counted(spark, monkeypatch):
    pick = random.Random(3)
    names = ["a", "Ab", "x" * 8, "x" * 9, "y" * 16, "Y" * 17, "é" * 8, "語" * 400, "z" * 100_000, "x" * 7 + "é"]
    rows = []
    for i in range(40):
        own = pick.choices(names, k=pick.randint(0, 12))
        rows.append(("-1 ".join(own), pick.choice(["en", None]), pick.choice(["a", "b", None])))
    rows += [rows[3], (None, "en", "a"), ("", "en", "c"), ("12 ?\n", None, None)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    want: dict[tuple, list[int]] = {}
    for text, lang, source in rows:
        own = [t.lower() for t in (text or "").replace("-1 ", "\n").split("\n") if t and t[0].isalpha()]
        for t in set(own):
            sums = want.setdefault((lang or "", source or "", t), [0, 0])
            sums[0], sums[1] = sums[0] + own.count(t), sums[1] + 1
    for held in (source_audit.HELD_TERMS, 1):
        monkeypatch.setattr(source_audit, "HELD_TERMS", held)
        counted = source_audit.count_terms(docs, "text", "lang", "source").groupBy("lang", "source", "term").agg(F.sum("occurrences"), F.sum("documents"))
        assert {tuple(r)[:3]: list(r)[3:] for r in counted.collect()} == want


def test_sources_without_terms_are_compared_and_clashing_names_do_no_harm(spark):
    rows = [("word other", "en", "a")] * 3 + [("word", "en", "b")] * 2 + [("1", "en", "c"), ("", "xx", "a"), ("", "xx", "b")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, term string, size string, lang string, count int")
    got = {tuple(r) for r in source_audit.audit_sources(docs, "text", "term", "size", 2).collect()}

    def share(n, size):
        return 1 + 10**9 * (n + 2) // size

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    # word and other: 3 and 3 in a, 2 and 0 in b, none in c; two terms are kept.
    a, b, c = (share(3, 10), share(3, 10)), (share(2, 6), share(0, 6)), (share(0, 4), share(0, 4))
    ab, ac, bc = (sum(map(apart, x, y)) for x, y in ((a, b), (a, c), (b, c)))
    every = (share(5, 12), share(3, 12))
    assert {r for r in got if r[2] == "term"} == {("en", "a", "term", "other", apart(a[1], every[1]), 1), ("en", "b", "term", "word", apart(b[0], every[0]), 1)}
    pairs = {(r[0], r[1], r[3]): r[4] for r in got if r[2] == "pair"}
    assert pairs == {**{("en", x, y): v for p, v in (("ab", ab), ("ac", ac), ("bc", bc)) for x, y in (p, p[::-1])}, ("xx", "a", "b"): 0, ("xx", "b", "a"): 0}
    assert source_audit.audit_sources(docs.limit(0), "text", "term", "size").count() == 0


def test_measures_describe_each_text_alone():
    texts = ["The cat sat. The cat sat.\nYes!", None, "", " \n", "A" * 50 + " " + "1$$$ " * 20, "one one one two", "é 語語"] + ["x " * 3_000_000, "end"]
    together = quality._all_measures(pa.array(texts))
    assert np.isfinite(together).all()
    for text, row in zip(texts, together):
        assert (quality._all_measures(pa.array([text], pa.string()))[0] == row).all()
        words = (text or "").split()
        assert row[1] == len(words)
        assert row[12] == pytest.approx(len(set(words)) / max(len(words), 1))
        assert row[11] == pytest.approx(sum(a == b for a, b in zip(words, words[1:])) / max(len(words), 1))


def test_additive_model_learns_curves_and_interactions():
    rng = np.random.default_rng(2)
    x = rng.random((6000, 4))
    chance = 1 / (1 + np.exp(-(6 * np.abs(x[:, 0] - 0.5) - 1.5 + 4 * ((x[:, 1] > 0.5) ^ (x[:, 2] > 0.5)) - 2)))
    y = (rng.random(6000) < chance).astype(float)
    model = quality.AdditiveModel(x[:4000], y[:4000])
    assert {1, 2} == set(model.pairs[0])
    assert np.abs(model.predict(x[4000:]) - chance[4000:]).mean() < 0.06
    assert quality.AdditiveModel(x[:0], y[:0]).predict(x[:2]).tolist() == [0.5, 0.5]


def test_quality_scores_tell_held_out_texts_apart(spark):
    pick = random.Random(4)

    def text(good):
        words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) for _ in range(pick.randint(5, 60))]
        return " ".join(words) + "." if good else "$$$ ".join(words)

    rows = [(f"k{i}", text(i % 3 > 0), 9.0) for i in range(900)] + [("k0", text(False), 9.0), (None, text(True), 9.0), ("n", None, 9.0), ("e", "", 9.0)]
    docs = spark.createDataFrame(rows, "key string, text string, score double")
    labels = spark.createDataFrame([(f"k{i}", int(i % 3 > 0)) for i in range(600)] + [("k1", 1), ("n", None), (None, 1)], "key string, good int")
    scored = quality.score_quality(docs, "key", "text", labels, "good")
    assert scored.columns == docs.columns and scored.count() == len(rows)
    scores = {r["key"]: r["score"] for r in scored.collect()}
    right = [(scores[f"k{i}"] >= 0.5) == (i % 3 > 0) for i in range(600, 900)]
    assert sum(right) >= 295 and scores["n"] == scores["e"]
    assert {r["score"] for r in quality.score_quality(docs, "key", "text", labels.limit(0), "good").collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), "key", "text", labels, "good").count() == 0
