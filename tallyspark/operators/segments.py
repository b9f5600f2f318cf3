"""Reports that compare groups of users: the dashboard cube, like-for-like lift
of the analysis assistant, and outcomes of users who own automations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import count_where, pct
from .population import ChannelModel, user_feature_flags

CUBE_FLAGS = ("active", "segment", "email", "converted", "churned")
TOTAL, NO_VALUE = "(total)", "(none)"


def metric_cube(m: ChannelModel) -> DataFrame:
    """Channel users and their outcomes for every combination of channel, plan,
    industry and country, with totals.

    A user of several channels counts once where the channel is the total, so
    each user gets one row for that beside a row per channel; every other sum
    is then a plain count.
    """
    flags = m.with_snapshot(user_feature_flags(m), ["industry", "country"])
    others = ("plan", "industry", "country")
    rows = flags.select("user_id", "channel", *[F.coalesce(F.col(c), F.lit(NO_VALUE)).alias(c) for c in others], *CUBE_FLAGS)
    # A user's channels are a bounded handful; any of the rows tells the rest.
    users = rows.groupBy("user_id").agg(
        F.array_append(F.collect_set("channel"), TOTAL).alias("channels"),
        *[F.first(c).alias(c) for c in (*others, *CUBE_FLAGS)],
    )
    seen = users.select(F.explode("channels").alias("channel"), *others, *CUBE_FLAGS)
    sets = [[F.col("channel"), *map(F.col, kept)] for n in range(len(others) + 1) for kept in combinations(others, n)]
    counts = seen.groupingSets(sets, "channel", *others).agg(
        F.count(F.lit(1)).alias("users"), *[count_where(F.col(f)).alias(f) for f in CUBE_FLAGS]
    )
    measures = ("users", *CUBE_FLAGS)
    cube = counts.select("channel", *[F.coalesce(F.col(c), F.lit(TOTAL)).alias(c) for c in others], *measures)
    # The grand total exists without users, too.
    empty = m.spark.range(1).select(
        *[F.lit(TOTAL).alias(c) for c in ("channel", *others)], *[F.lit(0).cast("long").alias(x) for x in measures]
    )
    return cube.unionByName(empty).groupBy("channel", *others).agg(*[F.sum(x).alias(x) for x in measures])


LIFT_OUTCOMES = ("active", "segment", "email", "converted")


def matched_lift(m: ChannelModel) -> DataFrame:
    """Outcomes of channel users with the analysis assistant against like users without.

    Users are compared within the same plan, industry and value class; control
    shares are weighted by the treated users of each class. Treated users
    without a counterpart are counted apart.
    """
    profile = m.snapshot().select(
        "user_id", F.coalesce(F.col("monthly_plan"), F.lit(m.cfg.free_plan)).alias("plan"), "industry", "is_high_value",
        F.coalesce(F.col("analyzer_enabled"), F.lit(False)).alias("treated"),
    )
    users = m.with_facts(m.pop_users().join(profile, "user_id"), LIFT_OUTCOMES)
    treated = F.col("treated")
    classes = users.groupBy("plan", "industry", "is_high_value").agg(
        count_where(treated).alias("t"), count_where(~treated).alias("c"),
        *[count_where(treated & F.col(o)).alias(f"t_{o}") for o in LIFT_OUTCOMES],
        *[count_where(~treated & F.col(o)).alias(f"c_{o}") for o in LIFT_OUTCOMES],
    )
    matched = (F.col("t") > 0) & (F.col("c") > 0)
    sums = classes.agg(
        F.coalesce(F.sum(F.when(matched, F.col("t"))), F.lit(0)).alias("matched_users"),
        F.coalesce(F.sum(F.when(~matched, F.col("t"))), F.lit(0)).alias("unmatched_users"),
        *[F.sum(F.when(matched, F.col(f"t_{o}"))).alias(f"t_{o}") for o in LIFT_OUTCOMES],
        *[F.sum(F.when(matched, F.col("t") * F.col(f"c_{o}") / F.col("c"))).alias(f"c_{o}") for o in LIFT_OUTCOMES],
    )
    outcomes = F.array(
        *[F.struct(F.lit(o).alias("outcome"), F.col(f"t_{o}").alias("t"), F.col(f"c_{o}").alias("c")) for o in LIFT_OUTCOMES]
    )
    rows = sums.select("matched_users", "unmatched_users", F.inline(outcomes))
    return rows.select(
        "outcome", "matched_users", "unmatched_users",
        (F.col("t") * 100.0 / F.col("matched_users")).alias("treated_pct"),
        (F.col("c") * 100.0 / F.col("matched_users")).alias("control_pct"),
        ((F.col("t") - F.col("c")) * 100.0 / F.col("matched_users")).alias("difference"),
    )


def journey_outcomes(m: ChannelModel) -> DataFrame:
    """Weekly-active and converted shares of the users who own automations, by the
    automation's status and number of steps. Ownerless automations only count
    as automations."""
    steps = F.col("step_count")
    band = (
        F.when(steps <= 5, "1-5").when(steps <= 10, "6-10").when(steps <= 20, "11-20").when(steps > 20, "21+")
        .otherwise("unknown")
    )
    owned = m.t.journeys.groupBy("status", band.alias("step_band"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        m.with_facts(owned, ["active", "converted"], everyone=True)
        .groupBy("status", "step_band")
        .agg(
            F.sum("n").alias("automations"), F.count("user_id").alias("owners"),
            count_where(F.col("active")).alias("a"), count_where(F.col("converted")).alias("c"),
        )
        .select(
            "status", "step_band", "automations", "owners",
            pct("a", "owners").alias("active_pct"), pct("c", "owners").alias("converted_pct"),
        )
    )


__all__ = ["journey_outcomes", "matched_lift", "metric_cube"]
