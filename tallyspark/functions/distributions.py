"""Exact normal and Student-t tail probabilities as Arrow-batched Pandas UDFs.

Spark has no error function or incomplete beta function among its built-ins.
These helpers are applied to per-group test results (one row per segment),
never to input rows, so the Python they run is proportional to the number
of groups tested.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normal_sf(x: float) -> float:
    return 0.5 * math.erfc(x / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    x = df / (df + t * t)
    return regularized_beta(df / 2.0, 0.5, x)


@F.pandas_udf(T.DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    """Two-sided p-value of a z statistic under the exact standard normal."""
    return z.map(lambda v: None if pd.isna(v) else 2.0 * _normal_sf(abs(float(v)))).astype("float64")


@F.pandas_udf(T.DoubleType())
def student_t_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided p-value of a t statistic under the exact Student t distribution."""
    out = [
        None if (pd.isna(a) or pd.isna(b)) else student_t_two_sided(float(a), float(b))
        for a, b in zip(t, df)
    ]
    return pd.Series(out, dtype="float64")


def two_sided_normal_p(z: Column) -> Column:
    return normal_two_sided_p(z.cast("double"))


def two_sided_t_p(t: Column, df: Column) -> Column:
    return student_t_p(t.cast("double"), df.cast("double"))
