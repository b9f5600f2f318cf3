"""Column expressions shared by every operator.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so callers stay inside whole-stage code generation and no Python
runs per row.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent. Surrounding white space is allowed.
NUMBER_PATTERN = r"^(?U)[\s\x1c-\x1f]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\x1c-\x1f]*$"
# A value that is only white space (the empty string included).
BLANK_PATTERN = r"^(?U)[\s\x1c-\x1f]*$"
# White space at either end of a value.
EDGE_SPACE_PATTERN = r"^(?U)[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: date | str) -> Column:
    return F.lit(d if isinstance(d, date) else date.fromisoformat(d))


def ratio_half_up(n: Column | str, d: Column | str, places: int, scale: int = 100) -> Column:
    """``round(scale * n / d, places)`` rounded half up, exactly, for non-negative counts.

    Integer arithmetic avoids the double-rounding that floating point division
    causes at ties; the result is NULL when the denominator is 0 or NULL.
    """
    n, d = col_(n).cast("long"), col_(d).cast("long")
    unit = 10**places
    num = n * (2 * scale * unit) + d
    den = d * 2
    q = (num - F.pmod(num, den)) / den
    return F.when(d > 0, q / unit)


def pct(n: Column | str, d: Column | str, places: int = 1) -> Column:
    """Percentage of two counts, half up, NULL when the denominator is 0."""
    return ratio_half_up(n, d, places)


def round_half_up(x: Column | str, places: int) -> Column:
    """Half-up rounding of a double on its shortest decimal form (Spark's ``round``)."""
    return F.round(col_(x).cast("double"), places)


def safe_div(a: Column | str, b: Column | str) -> Column:
    """``a / b`` that yields NULL instead of failing on a zero denominator."""
    return F.try_divide(col_(a).cast("double"), col_(b).cast("double"))


def sunday_week(d: Column | str) -> Column:
    """The Sunday on or before a date (weeks start on Sunday)."""
    d = col_(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp; sessions run with a UTC time zone."""
    return F.to_date(col_(ts))


def is_blank(c: Column | str) -> Column:
    """NULL or only white space."""
    c = col_(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def parse_number(c: Column | str) -> Column:
    """The value as a double when it is a finite decimal number, else NULL."""
    c = col_(c).cast("string")
    trimmed = F.regexp_replace(c, EDGE_SPACE_PATTERN, "")
    return F.when(c.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def count_where(cond: Column) -> Column:
    """Rows where a condition holds; NULL never counts."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def any_true(cond: Column) -> Column:
    """Aggregate: did the condition hold on any row (NULL counts as false)."""
    return F.coalesce(F.bool_or(cond), F.lit(False))


# Abramowitz-Stegun 26.2.17 approximation of the standard normal CDF: the
# constant p and the five polynomial coefficients b1..b5.
AS_P = 0.2316419
AS_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_cdf_as(x: Column | str) -> Column:
    """Standard normal CDF by the five-term Abramowitz-Stegun polynomial."""
    x = col_(x).cast("double")
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(AS_P) * ax)
    poly = F.lit(0.0)
    for b in reversed(AS_COEFFICIENTS):
        poly = (poly + F.lit(b)) * t
    upper = F.lit(1.0) - F.exp(-ax * ax / 2.0) / math.sqrt(2.0 * math.pi) * poly
    return F.when(x >= 0, upper).otherwise(F.lit(1.0) - upper)


def t_cdf_approx(t: Column | str, df: Column | str) -> Column:
    """Student-t CDF approximated through the normal: exact normal above 30
    degrees of freedom, else the normal at ``t * (1 - 1/(4 df))``."""
    t, df = col_(t).cast("double"), col_(df).cast("double")
    return F.when(df > 30, normal_cdf_as(t)).otherwise(
        normal_cdf_as(t * (F.lit(1.0) - F.lit(1.0) / (df * 4.0)))
    )
