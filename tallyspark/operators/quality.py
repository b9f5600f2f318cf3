"""Data-quality checks on source tables and report results.

Every check returns rows with a ``status`` of ``pass``, ``warn`` or (only the
rate-bound check) ``fail``; a failing check never raises, so a weekly run can
record it and go on. Each table is checked with one aggregate pass.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import sunday_week


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_row_count(df: DataFrame, name: str, minimum: int = 1000) -> DataFrame:
    """Pass when the table has at least ``minimum`` rows (repeats counted), else warn."""
    return df.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(name).alias("table_name"),
        F.when(F.col("observed") >= minimum, "pass").otherwise("warn").alias("status"),
        F.col("observed").cast("long").alias("observed"),
        F.lit(minimum).cast("long").alias("threshold"),
    )


def check_null_rates(df: DataFrame, name: str, max_rate: float = 0.05, columns=None) -> DataFrame:
    """Share of NULLs in each top-level column (a struct is NULL only as a whole;
    blank strings are not NULL). An empty table gives NULL and a warning."""
    columns = list(columns or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(columns)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_z{i}").alias("nulls"))
            for i, c in enumerate(columns)
        ]
    )
    long = agg.select("_n", F.inline(rows))
    observed = F.try_divide(F.col("nulls").cast("double"), F.nullif(F.col("_n"), F.lit(0)).cast("double"))
    return long.select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.when(observed <= max_rate, "pass").otherwise("warn").alias("status"),
        observed.alias("observed"),
        F.lit(float(max_rate)).alias("threshold"),
    )


def check_freshness(
    df: DataFrame, name: str, column: str, checked_at: datetime, max_hours: float = 72.0
) -> DataFrame:
    """Hours from the newest non-NULL timestamp to the check time (negative when
    later); NULL and a warning when there is none."""
    newest = F.max(F.col(column))
    hours = (F.lit(checked_at).cast("timestamp").cast("double") - newest.cast("double")) / 3600.0
    return df.agg(hours.alias("observed")).select(
        F.lit(name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.when(F.col("observed") <= max_hours, "pass").otherwise("warn").alias("status"),
        "observed",
        F.lit(float(max_hours)).alias("threshold"),
    )


def rate_columns(df: DataFrame) -> list[str]:
    """Columns holding percentages: names ending in ``_pct`` or ``_rate``, or ``pct``."""
    return [
        f.name
        for f in df.schema.fields
        if (f.name.endswith("_pct") or f.name.endswith("_rate") or f.name == "pct")
        and isinstance(f.dataType, T.NumericType)
    ]


def check_rate_bounds(df: DataFrame, result: str) -> DataFrame | None:
    """Fail a percentage column with any value outside [0, 100]; the only check that fails."""
    cols = rate_columns(df)
    if not cols:
        return None
    agg = df.agg(
        *[F.min(c).cast("double").alias(f"_lo{i}") for i, c in enumerate(cols)],
        *[F.max(c).cast("double").alias(f"_hi{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_lo{i}").alias("observed_min"),
                F.col(f"_hi{i}").alias("observed_max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    long = agg.select(F.inline(rows))
    bad = (F.col("observed_min") < 0) | (F.col("observed_max") > 100)
    return long.select(
        F.lit(result).alias("result"),
        "column_name",
        F.when(F.coalesce(bad, F.lit(False)), "fail").otherwise("pass").alias("status"),
        "observed_min",
        "observed_max",
    )


def rate_bound_checks(results: dict[str, DataFrame]) -> DataFrame:
    """Rate bounds of every percentage column of every result, as one DataFrame."""
    parts = [p for name, df in results.items() if (p := check_rate_bounds(df, name)) is not None]
    return _union(parts)


def lift_sign_checks(contrast: DataFrame, names=("segment_lift", "email_lift", "upgrade_multiplier")) -> DataFrame:
    """Warn when a cohort comparison is not positive."""
    return contrast.filter(F.col("comparison").isin(list(names))).select(
        "comparison",
        F.when(F.col("result") > 0, "pass").otherwise("warn").alias("status"),
        F.col("result").alias("observed"),
    )


def count_consistency_check(
    a: DataFrame, b: DataFrame, key: str = "channel", a_col: str = "connected", b_col: str = "total"
) -> DataFrame:
    """Warn where two reports disagree on a per-key count (or one side lacks the key)."""
    left = a.select(key, F.col(a_col).cast("long").alias("a"))
    right = b.select(key, F.col(b_col).cast("long").alias("b"))
    j = left.join(right, key, "full_outer")
    same = F.col("a").isNotNull() & F.col("b").isNotNull() & F.col("a").eqNullSafe(F.col("b"))
    return j.select(key, F.when(same, "pass").otherwise("warn").alias("status"), "a", "b")


def check_week_over_week(
    weekly: DataFrame, week: str, value: str, by: list[str], max_change: float = 0.5
) -> DataFrame:
    """Warn where a weekly value moved more than ``max_change`` against the
    calendar week 7 days earlier.

    ``previous`` is that week's value (0 when absent), so a gap week compares
    with zero, not with an older week; the change is relative to
    ``abs(previous)`` and NULL when previous is 0. An equi-join on (by, week)
    replaces a window, so no series is held in one task.
    """
    prev = weekly.select(
        *[F.col(b).alias(f"_p_{b}") for b in by],
        F.date_add(F.col(week), 7).alias("_p_week"),
        F.col(value).alias("previous"),
    )
    cond = F.col(week) == F.col("_p_week")
    for b in by:
        cond = cond & F.col(b).eqNullSafe(F.col(f"_p_{b}"))
    j = weekly.join(prev, cond, "left").withColumn("previous", F.coalesce(F.col("previous"), F.lit(0)).cast("long"))
    change = F.try_divide(
        F.abs(F.col(value) - F.col("previous")).cast("double"),
        F.nullif(F.abs(F.col("previous")), F.lit(0)).cast("double"),
    )
    return j.select(
        *by,
        week,
        value,
        "previous",
        change.alias("change"),
        F.when(change > max_change, "warn").otherwise("pass").alias("status"),
    )


def week_over_week_check(daily: DataFrame, max_change: float = 0.5) -> DataFrame:
    """Weekly connections per lower-cased channel against the week before."""
    weekly = daily.groupBy(
        F.lower("channel").alias("channel"), sunday_week("day").alias("week")
    ).agg(F.sum("connections").cast("long").alias("value"))
    return check_week_over_week(weekly, "week", "value", ["channel"], max_change)


def report_quality_checks(summary: DataFrame, daily: DataFrame, min_rows: int = 2, max_null: float = 0.05) -> DataFrame:
    """The report's default checks: channel summary row count and the NULL share
    of daily connection channels (blank strings are not NULL)."""
    rows = summary.agg(F.count(F.lit(1)).cast("double").alias("observed")).select(
        F.lit("channel_summary_rows").alias("name"),
        F.when(F.col("observed") >= min_rows, "pass").otherwise("warn").alias("status"),
        "observed",
        F.lit(float(min_rows)).alias("threshold"),
    )
    nulls = daily.agg(
        F.try_divide(
            F.count_if(F.col("channel").isNull()).cast("double"),
            F.nullif(F.count(F.lit(1)), F.lit(0)).cast("double"),
        ).alias("observed")
    ).select(
        F.lit("daily_connections_nulls").alias("name"),
        F.when(F.col("observed") <= max_null, "pass").otherwise("warn").alias("status"),
        "observed",
        F.lit(float(max_null)).alias("threshold"),
    )
    return rows.unionByName(nulls)


def quality_summary(*checks: DataFrame) -> DataFrame:
    """One row rolling up the statuses of all checks: counts and a pass flag
    (passed means nothing failed; warnings do not block)."""
    statuses = _union([c.select("status") for c in checks])
    agg = statuses.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "fail").alias("failures"),
        F.count_if(F.col("status") == "warn").alias("warnings"),
    )
    parts = F.array_compact(
        F.array(
            F.when(F.col("failures") > 0, F.concat(F.col("failures").cast("string"), F.lit(" failed"))),
            F.when(F.col("warnings") > 0, F.concat(F.col("warnings").cast("string"), F.lit(" warnings"))),
        )
    )
    return agg.select(
        "checks",
        "failures",
        "warnings",
        (F.col("failures") == 0).alias("passed"),
        F.when((F.col("failures") == 0) & (F.col("warnings") == 0), F.lit("All checks passed"))
        .otherwise(F.array_join(parts, ", "))
        .alias("summary"),
    )
