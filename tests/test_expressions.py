"""Rounding, dates, parsing, metric formulas and distributions on literal rows."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyspark.config import sunday_on_or_before
from tallyspark.functions import exprs, metrics
from tallyspark.functions.distributions import regularized_beta, student_t_two_sided
from tallyspark.functions.joins import among_keys


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "n,d,places,expected",
    [
        (1, 8, 1, 12.5),
        (1, 16, 1, 6.3),  # 6.25 rounds half up
        (1, 3, 2, 33.33),
        (2, 3, 1, 66.7),
        (200, 257, 1, 77.8),
        (40, 257, 1, 15.6),
        (5, 28, 1, 17.9),
        (1, 40, 1, 2.5),
        (1, 80, 1, 1.3),  # 1.25
        (7, 0, 1, None),
        (0, 5, 1, 0.0),
    ],
)
def test_pct_rounds_half_up_exactly(spark, n, d, places, expected):
    assert one(spark, exprs.pct(F.lit(n), F.lit(d), places)) == expected


def test_round_half_up_of_doubles(spark):
    assert one(spark, exprs.round_half_up(F.lit(2.675), 2)) == 2.68
    assert one(spark, exprs.round_half_up(F.lit(0.25), 1)) == 0.3


@pytest.mark.parametrize(
    "d",
    [date(2026, 4, 11), date(2026, 4, 12), date(2026, 4, 13), date(2026, 4, 18), date(2025, 12, 31)],
)
def test_sunday_week_matches_python(spark, d):
    assert one(spark, exprs.sunday_week(F.lit(d))) == sunday_on_or_before(d)
    assert sunday_on_or_before(d).weekday() == 6


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12", 12.0),
        (" 1.5 ", 1.5),
        ("-3", -3.0),
        ("+.5", 0.5),
        ("1e3", 1000.0),
        ("2.5E-2", 0.025),
        ("7.", 7.0),
        ("\t4\n", 4.0),
        ("nan", None),
        ("inf", None),
        ("1_000", None),
        ("1d", None),
        ("1f", None),
        ("abc", None),
        ("", None),
        ("   ", None),
        ("1 2", None),
    ],
)
def test_parse_number_accepts_only_finite_decimals(spark, text, expected):
    assert one(spark, exprs.parse_number(F.lit(text))) == expected


@pytest.mark.parametrize("text,blank", [(None, True), ("", True), ("  ", True), ("\t", True), (" a ", False), ("0", False)])
def test_blank(spark, text, blank):
    assert one(spark, exprs.is_blank(F.lit(text).cast("string"))) is blank


def test_metric_formulas_read_zero_denominators_as_zero(spark):
    assert one(spark, metrics.rate(F.lit(68), F.lit(100))) == 68.0
    assert one(spark, metrics.rate(F.lit(10), F.lit(0))) == 0.0
    assert one(spark, metrics.lift(F.lit(50), F.lit(0))) == 0.0
    assert one(spark, metrics.lift(F.lit(30.0), F.lit(15.0))) == 2.0
    assert one(spark, metrics.pct_reduction(F.lit(0), F.lit(0))) == 0.0
    assert one(spark, metrics.pct_reduction(F.lit(20.0), F.lit(5.0))) == 75.0
    assert one(spark, metrics.delta(F.lit(None).cast("double"), F.lit(2.0))) == -2.0


def test_normal_cdf_polynomial_is_close_to_erf(spark):
    for x in (-3.0, -1.0, 0.0, 0.5, 1.96, 4.0):
        exact = 0.5 * math.erfc(-x / math.sqrt(2))
        assert abs(one(spark, exprs.normal_cdf_as(F.lit(x))) - exact) < 1e-6


def test_t_approximation_switches_at_30_degrees(spark):
    big = one(spark, exprs.t_cdf_approx(F.lit(2.0), F.lit(31)))
    small = one(spark, exprs.t_cdf_approx(F.lit(2.0), F.lit(10)))
    assert abs(big - one(spark, exprs.normal_cdf_as(F.lit(2.0)))) < 1e-12
    assert abs(small - one(spark, exprs.normal_cdf_as(F.lit(2.0 * (1 - 1 / 40))))) < 1e-12


def test_student_t_exact_tail():
    # Two-sided tails of Student's t from standard tables.
    assert abs(student_t_two_sided(2.228, 10) - 0.05) < 1e-4
    assert abs(student_t_two_sided(1.96, 1e6) - 0.05) < 1e-4
    assert abs(student_t_two_sided(0.0, 5) - 1.0) < 1e-12
    assert abs(regularized_beta(2.0, 3.0, 0.4) - 0.5248) < 1e-4


@pytest.mark.parametrize("size", [0, 1, 500, 40_000])
def test_key_filter_keeps_all_its_keys_and_few_others(spark, size):
    keys = spark.range(0, 7 * size, 7).select(F.col("id").alias("key"))
    rows = spark.range(0, 300_000).select(F.col("id").alias("key")).unionByName(spark.createDataFrame([(None,)], "key long"))
    kept = rows.filter(among_keys(keys.unionByName(keys), "key"))
    assert kept.join(keys, "key", "left_semi").count() == size
    assert kept.count() - size < 0.05 * 300_000


def test_key_filter_beyond_its_largest_size_still_keeps_all_keys(spark, monkeypatch):
    monkeypatch.setattr("tallyspark.functions.joins.MAX_WORDS", 4)
    keys = spark.range(0, 1000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    assert keys.filter(among_keys(keys, "key")).count() == 1000
