"""Metric formulas of the derived results.

Unlike report percentages (NULL on a zero denominator), these read a zero or
NULL denominator as 0.0, so a missing cohort never breaks a comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exprs import col_


def _z(c: Column | str) -> Column:
    return F.coalesce(col_(c).cast("double"), F.lit(0.0))


def rate(n: Column | str, d: Column | str) -> Column:
    """100 * n / d; 0.0 when d is 0 or NULL."""
    return F.coalesce(F.try_divide(_z(n) * 100.0, F.nullif(_z(d), F.lit(0.0))), F.lit(0.0))


def lift(a: Column | str, b: Column | str) -> Column:
    """a / b; 0.0 when b is 0 or NULL."""
    return F.coalesce(F.try_divide(_z(a), F.nullif(_z(b), F.lit(0.0))), F.lit(0.0))


def delta(a: Column | str, b: Column | str) -> Column:
    """a - b with NULL read as 0."""
    return _z(a) - _z(b)


def pct_reduction(high: Column | str, low: Column | str) -> Column:
    """100 * (high - low) / high; 0.0 when high is 0 or NULL."""
    return F.coalesce(
        F.try_divide((_z(high) - _z(low)) * 100.0, F.nullif(_z(high), F.lit(0.0))), F.lit(0.0)
    )


# Named uses of the formulas in the weekly report.
segment_creation_rate = email_send_rate = wau_rate = disconnect_rate = free_to_paid_rate = paid_pct = rate
multiplier = upgrade_multiplier = product_attachment_multiplier = lift
disconnect_rate_reduction = pct_reduction
