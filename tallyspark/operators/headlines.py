"""The weekly headline metrics for every group of users at once."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import count_where, lit_date, pct, ratio_half_up, utc_date
from .channel import free_user_cohorts, upgrade_candidates
from .insights import PRIORITY_ORDER, RECOMMENDATION_RULES
from .population import ChannelModel


def _ratio(a: F.Column, b: F.Column, places: int, scale: int = 1) -> F.Column:
    """``scale * a / b`` of two shares given to ``places``, to one place; 0 when
    ``b`` is 0 or missing. The shares become whole numbers, so ties round exactly."""
    a, b = (F.coalesce(F.round(x * 10**places).cast("long"), F.lit(0)) for x in (a, b))
    return F.coalesce(F.signum(a) * ratio_half_up(F.abs(a), b, 1, scale), F.lit(0.0))


def grouped_headlines(m: ChannelModel, by: str = "industry") -> DataFrame:
    """Headline metrics and fired recommendations per value of the profile column ``by``.

    Each metric covers only the group's users. Users without a profile or a
    value form a NULL group, which always exists. Every report behind the
    metrics is reduced to counts per group, and one aggregate joins them.
    """
    cfg = m.cfg
    group = m.snapshot().select("user_id", by)
    users = m.with_facts(
        m.with_snapshot(m.pop_users(), ["analyzer_enabled", "monthly_plan", by]),
        ["segment", "email_any", "segment_recent", "disconnected"],
    )
    treated = F.coalesce(F.col("analyzer_enabled"), F.lit(False))
    paid = F.col("monthly_plan").isNotNull()
    counts: dict[str, F.Column] = {}
    for name, cohort in (("treated", treated), ("control", ~treated)):
        counts |= {name: cohort, f"{name}_segment": cohort & F.col("segment"), f"{name}_email": cohort & F.col("email_any")}
    for name, cohort in (("idle", paid & ~F.col("segment_recent")), ("busy", paid & F.col("segment_recent"))):
        counts |= {name: cohort, f"{name}_left": cohort & F.col("disconnected")}
    usage = users.groupBy(by).agg(*[count_where(c).alias(n) for n, c in counts.items()])

    busy, up = F.col("segment_window"), F.col("_up").isNotNull()
    upgrades = upgrade_candidates(m).join(group, "user_id", "left").groupBy(by).agg(
        count_where(busy).alias("segmenters"), count_where(busy & up).alias("segmenters_up"),
        count_where(~busy).alias("others"), count_where(~busy & up).alias("others_up"),
    )
    free = free_user_cohorts(m).filter(F.col("cohort") == "in_pop").join(group, "user_id", "left").groupBy(by).agg(
        F.count(F.lit(1)).alias("free"), count_where(F.col("converted")).alias("free_converted")
    )
    day = utc_date("created_at")
    recent = (day > lit_date(cfg.as_of - timedelta(days=cfg.daily_adds_days))) & (day <= lit_date(cfg.as_of))
    adds = (
        m.pop().filter(recent & (F.col("channel") == cfg.primary_channel))
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        .join(group, "user_id", "left").groupBy(by).agg(F.sum("n").alias("adds"))
    )
    known = group.select(by).distinct()
    nobody = m.spark.range(1).select(F.lit(None).cast("string").alias(by))
    parts = [usage, upgrades, free, adds, known, nobody]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    g = stacked.groupBy(by).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in stacked.columns if c != by])

    idle, active = pct("idle_left", "idle"), pct("busy_left", "busy")
    metrics = g.select(
        by,
        _ratio(pct("treated_segment", "treated"), pct("control_segment", "control"), 1).alias("segment_lift"),
        _ratio(pct("treated_email", "treated"), pct("control_email", "control"), 1).alias("email_lift"),
        _ratio(F.coalesce(idle, F.lit(0.0)) - F.coalesce(active, F.lit(0.0)), idle, 1, 100).alias("disconnect_reduction"),
        _ratio(pct("segmenters_up", "segmenters", 3), pct("others_up", "others", 3), 3).alias("upgrade_multiplier"),
        ratio_half_up("adds", F.lit(cfg.daily_adds_days), 1, 1).alias("daily_adds"),
        _ratio(pct("free_converted", "free", 2), F.lit(1.0), 2).alias("paid_conversion"),
    )
    # sorted() keeps the order of rules of equal priority.
    rules = sorted(RECOMMENDATION_RULES, key=lambda r: PRIORITY_ORDER.index(r[1]))
    fired = [F.when(F.col(n) >= x if op == ">=" else F.col(n) < x, F.lit(n)) for n, _, op, x in rules]
    return metrics.withColumn("recommendations", F.concat_ws(",", *fired))


__all__ = ["grouped_headlines"]
