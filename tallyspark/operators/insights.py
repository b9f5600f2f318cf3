"""Derived results chained onto the channel reports: cohort comparisons, funnel
drop-off, feature lift ranking, stacking effect, retention and churn rates,
benchmark scorecard, headline metrics and rule-based recommendations.

Inputs are report results (a few rows each); every function is a DataFrame
transform, so it works for any number of channels or segments.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions.exprs import lit_date, pct, round_half_up
from ..functions.metrics import delta, lift, pct_reduction


def _pick(df: DataFrame, key: str, value_col: str, cohort: str) -> F.Column:
    """Aggregate expression: the value of one cohort's row, 0 when missing or NULL."""
    return F.coalesce(
        F.max(F.when(F.col(key) == cohort, F.col(value_col))).cast("double"), F.lit(0.0)
    )


def _contrast(df: DataFrame, by: Sequence[str], name: str, key: str, value_col: str, a: str, b: str, formula) -> DataFrame:
    pair = df.groupBy(*by).agg(_pick(df, key, value_col, a).alias("a"), _pick(df, key, value_col, b).alias("b"))
    return pair.select(
        *by, F.lit(name).alias("comparison"), "a", "b", round_half_up(formula("a", "b"), 1).alias("result")
    )


def cohort_contrast(
    treatment: DataFrame, behavior: DataFrame, upgrade: DataFrame, free_paid: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Five comparisons of report cohorts: segment and email lift, disconnect
    reduction, upgrade multiplier and the free-to-paid rate difference.

    With ``by``, the reports have these columns too, and each group is compared by
    itself; a group gets the comparisons whose reports have it.
    """
    parts = [
        _contrast(treatment, by, "segment_lift", "cohort", "segment_pct", "with_analyzer", "without_analyzer", lift),
        _contrast(treatment, by, "email_lift", "cohort", "email_pct", "with_analyzer", "without_analyzer", lift),
        _contrast(
            behavior,
            by,
            "disconnect_reduction",
            "behavior",
            "disconnect_pct",
            "no_segment_activity",
            "segment_creators",
            pct_reduction,
        ),
        _contrast(upgrade, by, "upgrade_multiplier", "cohort", "upgrade_rate", "active_segmenters", "non_segmenters", lift),
        _contrast(free_paid, by, "free_to_paid", "cohort", "conversion_rate", "with_analyzer", "in_pop", delta),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FUNNEL_STAGES = (
    ("connection_to_wau", None, "became_wau_rate"),
    ("wau_to_email", "became_wau_rate", "email_30d_rate"),
    ("email_to_segment", "email_30d_rate", "segment_30d_rate"),
)


def funnel_dropoff(funnel: DataFrame) -> DataFrame:
    """Stage rates per channel and the stage with the largest positive drop
    (earlier stage wins ties; ``none`` when nothing drops). Automation is not a stage."""
    rates = funnel.select(
        "channel",
        "connected",
        F.coalesce(F.col("wau_rate"), F.lit(0.0)).alias("became_wau_rate"),
        F.coalesce(F.col("email_30d_rate"), F.lit(0.0)).alias("email_30d_rate"),
        F.coalesce(F.col("segment_30d_rate"), F.lit(0.0)).alias("segment_30d_rate"),
        F.coalesce(F.col("automation_rate"), F.lit(0.0)).alias("automation_rate"),
    )
    drops = [
        ((F.lit(100.0) if before is None else F.col(before)) - F.col(after), name)
        for name, before, after in FUNNEL_STAGES
    ]
    best = F.greatest(*[d for d, _ in drops])
    choice = F.lit("none")
    for d, name in reversed(drops):
        choice = F.when((d > 0) & (d == best), F.lit(name)).otherwise(choice)
    return rates.withColumn("biggest_dropoff", choice)


def feature_lift_ranking(features: DataFrame) -> DataFrame:
    """Features ranked by conversion lift with over without; a zero baseline gives +infinity."""
    base = features.select(
        "feature",
        F.coalesce(F.col("conversion_rate_with"), F.lit(0.0)).alias("conversion_with"),
        F.coalesce(F.col("conversion_rate_without"), F.lit(0.0)).alias("conversion_without"),
    )
    lifted = base.withColumn(
        "lift",
        F.when(F.col("conversion_without") == 0, F.lit(float("inf"))).otherwise(
            round_half_up(F.col("conversion_with") / F.col("conversion_without"), 1)
        ),
    )
    # A handful of rows (one per feature), so a global ordering window is cheap.
    order = Window.orderBy(F.col("lift").desc(), F.col("feature").asc())
    return lifted.withColumn("rank", F.row_number().over(order))


def stacking_effect(stacking: DataFrame) -> DataFrame:
    """Weekly-active gain of each product count over the lowest count present."""
    base = stacking.select("product_count", "users", F.coalesce(F.col("wau_pct"), F.lit(0.0)).alias("wau_pct"))
    # At most one row per product count, so a global window is cheap.
    lowest = F.first("wau_pct").over(
        Window.orderBy("product_count").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return base.withColumn("incremental_wau", round_half_up(F.col("wau_pct") - lowest, 1))


def retention_rates(cohorts: DataFrame, offsets=(0, 1, 2, 4, 8, 12)) -> DataFrame:
    """Weekly cohort retention as percentages of cohort size; empty cohorts dropped."""
    return cohorts.filter(F.col("cohort_size") > 0).select(
        "channel",
        "cohort_week",
        "cohort_size",
        *[pct(f"week_{k}", "cohort_size", 1).alias(f"week_{k}_pct") for k in offsets],
    )


def churn_windows(timing: DataFrame) -> DataFrame:
    """Disconnect timing buckets as percentages of all disconnects; zero totals dropped."""
    buckets = [
        ("churned_week1", "week1_pct"),
        ("churned_month1", "month1_pct"),
        ("churned_month2", "month2_pct"),
        ("churned_after_60d", "after_60d_pct"),
    ]
    return timing.filter(F.col("total_churned") > 0).select(
        "channel",
        "total_churned",
        *[pct(src, "total_churned", 1).alias(dst) for src, dst in buckets],
        F.coalesce(F.col("avg_days_to_churn"), F.lit(0.0)).alias("avg_days"),
    )


def benchmark_scorecard(
    summary: DataFrame, engagement: DataFrame, attachment: DataFrame, cfg: ReportConfig
) -> DataFrame:
    """Three metrics of the first tracked channel against benchmark values.

    The leader is ``ours`` only when strictly ahead; a tie goes to the benchmark.
    """
    ch = cfg.primary_channel
    scale = summary.agg(
        F.coalesce(
            F.sum(F.when(F.lower("name") == ch, F.col("total_connections"))).cast("double"), F.lit(0.0)
        ).alias("ours")
    )
    eng = engagement.filter(F.col("channel") == ch).agg(
        F.coalesce(
            pct(F.sum("wau_users"), F.sum("total_users"), 1), F.lit(0.0)
        ).alias("ours")
    )
    top = attachment.agg(
        F.coalesce(F.max(F.when(F.col("channel") == ch, F.col("automation_pct"))), F.lit(0.0)).alias("ours")
    )
    rows = None
    for name, frame in (("scale", scale), ("engagement", eng), ("top_attachment", top)):
        part = frame.select(
            F.lit(name).alias("dimension"),
            F.lit(float(cfg.benchmarks[name])).alias("benchmark"),
            F.col("ours").cast("double").alias("ours"),
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows.select(
        "dimension",
        "benchmark",
        "ours",
        round_half_up(F.col("ours") - F.col("benchmark"), 1).alias("delta"),
        F.when(F.col("ours") > F.col("benchmark"), "ours").otherwise("benchmark").alias("leader"),
    )


def daily_adds(daily: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Mean daily connections of the first tracked channel (all raw spellings) over
    the days ending at as_of; missing days count as 0. One row."""
    first = cfg.as_of - timedelta(days=cfg.daily_adds_days - 1)
    window = (F.col("day") >= lit_date(first)) & (F.col("day") <= lit_date(cfg.as_of))
    return daily.agg(
        (
            F.coalesce(
                F.sum(F.when(window & (F.lower("channel") == cfg.primary_channel), F.col("connections"))),
                F.lit(0),
            ).cast("double")
            / float(cfg.daily_adds_days)
        ).alias("daily_adds")
    )


HEADLINE_COLUMNS = (
    "segment_lift",
    "email_lift",
    "disconnect_reduction",
    "upgrade_multiplier",
    "daily_adds",
    "paid_conversion",
)


def headline_metrics(
    contrast: DataFrame, daily: DataFrame, free_paid: DataFrame, quality: DataFrame | None, cfg: ReportConfig
) -> DataFrame:
    """The weekly headline row: lifts, reduction, multiplier, daily adds, paid
    conversion of channel users and whether the checks passed (false without
    ``quality``).

    The inputs are stacked as (metric, value) rows and folded by one global
    aggregate, so the row exists even when an input is empty.
    """
    long = (
        contrast.select(F.col("comparison").alias("metric"), F.col("result").cast("double").alias("value"))
        .unionByName(daily_adds(daily, cfg).select(F.lit("daily_adds").alias("metric"), F.col("daily_adds").alias("value")))
        .unionByName(
            free_paid.filter(F.col("cohort") == "in_pop").select(
                F.lit("paid_conversion").alias("metric"), F.col("conversion_rate").cast("double").alias("value")
            )
        )
    )
    if quality is not None:
        long = long.unionByName(
            quality.select(F.lit("checks_passed").alias("metric"), F.col("passed").cast("double").alias("value"))
        )

    def metric(n: str) -> F.Column:
        return F.coalesce(F.max(F.when(F.col("metric") == n, F.col("value"))), F.lit(0.0))

    return long.agg(
        lit_date(cfg.as_of).alias("as_of"),
        *[round_half_up(metric(n), 1).alias(n) for n in HEADLINE_COLUMNS],
        F.coalesce(F.min(F.when(F.col("metric") == "checks_passed", F.col("value"))) == 1.0, F.lit(False)).alias(
            "checks_passed"
        ),
    )


# Recommendation rules: (metric, priority, comparison, threshold), in rule order.
RECOMMENDATION_RULES = (
    ("segment_lift", "high", ">=", 2.0),
    ("daily_adds", "high", "<", 30.0),
    ("paid_conversion", "critical", "<", 5.0),
    ("upgrade_multiplier", "medium", ">=", 2.0),
    ("disconnect_reduction", "medium", ">=", 20.0),
)
PRIORITY_ORDER = ("critical", "high", "medium", "low")


def threshold_recommendations(headline: DataFrame, rules=RECOMMENDATION_RULES, by: Sequence[str] = ()) -> DataFrame:
    """Rules that fire on the headline row, ordered by priority then rule order.
    A NULL metric reads 0, so "below" rules fire on missing data. With ``by``, the
    headline has a row for each group of these columns, and so have the results."""
    entries = []
    for i, (metric, priority, op, threshold) in enumerate(rules):
        v = F.coalesce(F.col(metric).cast("double"), F.lit(0.0))
        fires = v >= threshold if op == ">=" else v < threshold
        entries.append(
            F.struct(
                F.lit(metric).alias("rule"),
                F.lit(priority).alias("priority"),
                v.alias("value"),
                fires.alias("fires"),
                F.lit(PRIORITY_ORDER.index(priority)).alias("p"),
                F.lit(i).alias("i"),
            )
        )
    fired = headline.select(*by, F.inline(F.array(*entries))).filter("fires")
    # At most one row per rule and group, so the ordering window is cheap.
    order = Window.partitionBy(*by).orderBy("p", "i")
    return fired.select(
        *by, "rule", "priority", "value", F.row_number().over(order).alias("position")
    )
