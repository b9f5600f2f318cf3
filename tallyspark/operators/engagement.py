"""Engagement reports beyond adoption: email delivery and engagement rates,
churn reasons, and the depth of weekly activity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import lit_date, pct
from .population import ChannelModel


def email_engagement(m: ChannelModel) -> DataFrame:
    """Per tracked channel, email sends since start by the channel's users:
    sends, and sent, delivered, opened and bounced totals with delivery, open
    and bounce rates (1 place, NULL on a zero base). A user in both channels
    counts in each.

    Sends are summed per user first (partial aggregation collapses a busy
    account), then joined one-to-one to the channel members.
    """
    per_user = (
        m.t.email_sends.filter(F.col("send_date") >= lit_date(m.cfg.start))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("sends.sent").alias("_sent"),
            F.sum("sends.delivered").alias("_delivered"),
            F.sum("sends.opened").alias("_opened"),
            F.sum("sends.bounced").alias("_bounced"),
        )
    )
    j = m.members().select("user_id", "channel").join(per_user, "user_id", "inner")
    agg = j.groupBy("channel").agg(
        F.count(F.lit(1)).alias("senders"),
        F.sum("_n").alias("sends"),
        F.coalesce(F.sum("_sent"), F.lit(0)).alias("sent"),
        F.coalesce(F.sum("_delivered"), F.lit(0)).alias("delivered"),
        F.coalesce(F.sum("_opened"), F.lit(0)).alias("opened"),
        F.coalesce(F.sum("_bounced"), F.lit(0)).alias("bounced"),
    )
    return agg.select(
        "channel",
        "senders",
        "sends",
        "sent",
        "delivered",
        "opened",
        "bounced",
        pct("delivered", "sent").alias("delivery_rate"),
        pct("opened", "delivered").alias("open_rate"),
        pct("bounced", "sent").alias("bounce_rate"),
    )


def churn_reasons(churn: DataFrame) -> DataFrame:
    """Churn events per plan at churn and reason, with each reason's share of the
    plan's events (1 place). Reasons are compared lower-cased with runs of white
    space collapsed and the ends trimmed; a missing or blank reason is
    ``unspecified`` and a missing plan ``unknown``."""
    reason = F.trim(F.regexp_replace(F.lower(F.col("reason")), r"\s+", " "))
    labelled = churn.select(
        "user_id",
        F.coalesce(F.col("plan_at_churn"), F.lit("unknown")).alias("plan_at_churn"),
        F.when(reason.isNull() | (reason == ""), F.lit("unspecified")).otherwise(reason).alias("reason"),
    )
    counts = labelled.groupBy("plan_at_churn", "reason").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    # Reasons are free text, so a plan may have very many: its total is a
    # separate small aggregate joined back, not a window over its reasons.
    totals = counts.groupBy("plan_at_churn").agg(F.sum("events").alias("_total"))
    return counts.join(totals, "plan_at_churn").select(
        "plan_at_churn", "reason", "events", "users", pct(F.col("events"), F.col("_total"), 1).alias("pct_of_plan")
    )


def activity_depth(m: ChannelModel) -> DataFrame:
    """Weekly activity since start of channel users against all other users:
    user-weeks by active days (0 to 7), their share of the segment's
    user-weeks, and mean logins (2 places)."""
    users = m.pop_users().select("user_id", F.lit(True).alias("_in"))
    weeks = m.t.weekly_activity.filter(F.col("week") >= lit_date(m.cfg.start))
    j = weeks.join(users, "user_id", "left")
    segment = F.when(F.col("_in"), "channel_users").otherwise("other_users")
    counts = j.groupBy(segment.alias("segment"), F.col("active_days")).agg(
        F.count(F.lit(1)).alias("user_weeks"), F.avg("logins").alias("_logins")
    )
    # At most eight rows per segment.
    total = F.sum("user_weeks").over(Window.partitionBy("segment"))
    return counts.select(
        "segment",
        "active_days",
        "user_weeks",
        pct(F.col("user_weeks"), total, 1).alias("pct_of_segment"),
        F.round("_logins", 2).alias("avg_logins"),
    )


def plan_migration(m: ChannelModel) -> DataFrame:
    """Month-over-month moves between snapshot plans of each channel's users.

    For users with a snapshot in a month and in the next one: one row per
    channel, month, plan then and plan a month later (a NULL plan is free),
    with the users and their share of the channel's users on that plan in
    that month (1 place). The two months are matched by an equi-join on
    (user, next month), one row per side.
    """
    free = m.cfg.free_plan
    snaps = m.t.monthly_profiles.select(
        "user_id", "month", F.coalesce(F.col("monthly_plan"), F.lit(free)).alias("plan")
    ).dropDuplicates(["user_id", "month"])
    nxt = snaps.select(
        "user_id", F.add_months(F.col("month"), -1).alias("month"), F.col("plan").alias("to_plan")
    )
    moves = snaps.withColumnRenamed("plan", "from_plan").join(nxt, ["user_id", "month"])
    j = m.members().select("user_id", "channel").join(moves, "user_id")
    counts = j.groupBy("channel", "month", "from_plan", "to_plan").agg(F.count(F.lit(1)).alias("users"))
    totals = counts.groupBy("channel", "month", "from_plan").agg(F.sum("users").alias("_total"))
    return counts.join(totals, ["channel", "month", "from_plan"]).select(
        "channel", "month", "from_plan", "to_plan", "users", pct(F.col("users"), F.col("_total"), 1).alias("pct_of_from")
    )


def channel_reactivation(m: ChannelModel, accuracy: int = 10000) -> DataFrame:
    """Per channel: users who disconnected, those who connected again after
    their first disconnect, the return rate (1 place) and the approximate
    median days from that disconnect to the first later connection.

    The first disconnect is one row per (user, channel); it is joined to the
    user's connections, a many-to-one join that forms no pairs (AQE splits a
    hot account's side), and reduced to the first later connection.
    """
    pop = m.pop()
    first_off = (
        pop.filter(F.col("is_deleted") & F.col("deleted_at").isNotNull())
        .groupBy("user_id", "channel")
        .agg(F.min("deleted_at").alias("_off"))
    )
    back = (
        pop.select("user_id", "channel", F.col("created_at").alias("_on"))
        .join(first_off, ["user_id", "channel"])
        .filter(F.col("_on") > F.col("_off"))
        .groupBy("user_id", "channel")
        .agg(F.min("_on").alias("_return"))
    )
    j = first_off.join(back.select("user_id", "channel", "_return"), ["user_id", "channel"], "left")
    days = F.datediff(F.to_date("_return"), F.to_date("_off"))
    agg = j.groupBy("channel").agg(
        F.count(F.lit(1)).alias("disconnected_users"),
        F.count("_return").alias("returned_users"),
        F.percentile_approx(days, 0.5, accuracy).cast("long").alias("median_days_to_return"),
    )
    return agg.select(
        "channel",
        "disconnected_users",
        "returned_users",
        pct("returned_users", "disconnected_users").alias("return_rate"),
        "median_days_to_return",
    )


def load_delay_profile(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per source, how many rows arrived how many days after their own date.

    ``sources`` maps a name to a table with ``loaded_at`` and its date column.
    Repeated rows count each time, as a stream receives them.
    """
    parts = [
        df.select(F.lit(name).alias("source"), F.datediff(F.to_date("loaded_at"), F.col(day)).alias("delay_days"))
        for name, (df, day) in sources.items()
    ]
    counts = reduce(DataFrame.unionByName, parts).groupBy("source", "delay_days").agg(F.count(F.lit(1)).alias("row_count"))
    # One row per source and delay from here on.
    source = Window.partitionBy("source")
    total = F.sum("row_count").over(source)
    so_far = F.sum("row_count").over(source.orderBy("delay_days"))
    return counts.select(
        "source", "delay_days", "row_count",
        (F.col("row_count") * 100.0 / total).alias("rows_pct"),
        (so_far * 100.0 / total).alias("cumulative_pct"),
    )
