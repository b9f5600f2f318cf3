"""User journeys after connecting: activation funnels, time to value, feature
conversion, product stacking, weekly cohort retention and churn timing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import count_where, pct, round_half_up, sunday_week, utc_date
from .population import ChannelModel


def activation_funnel(m: ChannelModel) -> DataFrame:
    """Per channel: connected users and the independent stages weekly active since
    start, first delivered email and first segment action within N days of a
    connect date, and any automation.

    Stages are not nested and have no lower bound: an action before connecting
    counts. "Within N days of some connect date" is "within N days of the
    latest connect date", so one date per (user, channel) suffices.
    """
    days = m.cfg.funnel_days
    f = m.with_facts(
        m.members(), ["became_wau", "first_email", "first_segment", "automation"]
    )
    limit = F.date_add(F.col("last_connect"), days)
    agg = f.groupBy("channel").agg(
        F.count(F.lit(1)).alias("connected"),
        count_where(F.col("became_wau")).alias("became_wau"),
        count_where(F.col("first_email") <= limit).alias("sent_email_30d"),
        count_where(F.col("first_segment") <= limit).alias("created_segment_30d"),
        count_where(F.col("automation")).alias("has_automation"),
    )
    return agg.select(
        "channel",
        "connected",
        "became_wau",
        pct("became_wau", "connected").alias("wau_rate"),
        "sent_email_30d",
        pct("sent_email_30d", "connected").alias("email_30d_rate"),
        "created_segment_30d",
        pct("created_segment_30d", "connected").alias("segment_30d_rate"),
        "has_automation",
        pct("has_automation", "connected").alias("automation_rate"),
    )


def activation_funnel_strict(m: ChannelModel) -> DataFrame:
    """Nested N-day funnel from the first connect date c of each (user, channel).

    active: a weekly-active week from the Sunday on or before c to c + N;
    email: active and a delivered email in [c, c + N]; segment: email and a
    segment action in [c, c + N]. Activity is first reduced to distinct
    (user, date) rows, so a busy account joins with at most one row per day.
    """
    days = m.cfg.funnel_days
    members = m.members().select("user_id", "channel", F.col("first_connect").alias("c"))
    weeks = (
        m.t.weekly_activity.filter(F.col("wau") & m.tracked()).select("user_id", F.col("week").alias("d")).distinct()
    )
    emails = (
        m.t.email_sends.filter((F.col("sends.delivered") > 0) & m.tracked())
        .select("user_id", F.col("send_date").alias("d"))
        .distinct()
    )
    segments = (
        m.t.segment_actions.filter(F.col("action_type").contains(m.cfg.segment_marker) & m.tracked())
        .select("user_id", F.col("action_date").alias("d"))
        .distinct()
    )

    def hit(events: DataFrame, lower, name: str) -> DataFrame:
        j = members.join(events, "user_id", "inner").filter(
            (F.col("d") >= lower) & (F.col("d") <= F.date_add(F.col("c"), days))
        )
        return j.select("user_id", "channel").distinct().withColumn(name, F.lit(True))

    f = (
        members.join(hit(weeks, sunday_week("c"), "a"), ["user_id", "channel"], "left")
        .join(hit(emails, F.col("c"), "e"), ["user_id", "channel"], "left")
        .join(hit(segments, F.col("c"), "s"), ["user_id", "channel"], "left")
    )
    a = F.coalesce(F.col("a"), F.lit(False))
    e = a & F.coalesce(F.col("e"), F.lit(False))
    s = e & F.coalesce(F.col("s"), F.lit(False))
    agg = f.groupBy("channel").agg(
        F.count(F.lit(1)).alias("connected"),
        count_where(a).alias("active_30d"),
        count_where(e).alias("email_30d"),
        count_where(s).alias("segment_30d"),
    )
    return agg.select(
        "channel",
        "connected",
        "active_30d",
        pct("active_30d", "connected").alias("active_rate"),
        "email_30d",
        pct("email_30d", "connected").alias("email_rate"),
        "segment_30d",
        pct("segment_30d", "connected").alias("segment_rate"),
    )


def time_to_value(m: ChannelModel, accuracy: int = 10000) -> DataFrame:
    """Approximate median days from a connect date to the first delivered email and
    to the first segment action, over distinct (user, channel, connect date).

    A first action before the connect date leaves that unit out of the median
    (this is not an as-of join). ``percentile_approx`` is a mergeable sketch:
    its rank error is at most count / accuracy.
    """
    units = m.pop().select("user_id", "channel", utc_date("created_at").alias("connect")).distinct()
    f = m.with_facts(units, ["first_email", "first_segment"])
    email_days = F.datediff("first_email", "connect")
    seg_days = F.datediff("first_segment", "connect")
    kept = f.select(
        "channel",
        F.when(email_days >= 0, email_days).alias("email_days"),
        F.when(seg_days >= 0, seg_days).alias("seg_days"),
    ).filter(F.col("email_days").isNotNull() | F.col("seg_days").isNotNull())
    return kept.groupBy("channel").agg(
        F.percentile_approx("email_days", 0.5, accuracy).cast("long").alias("median_days_to_first_email"),
        F.percentile_approx("seg_days", 0.5, accuracy).cast("long").alias("median_days_to_first_segment"),
    )


FEATURES = (
    ("segment_creation", "segment"),
    ("email_send", "email"),
    ("automation", "automation"),
    ("sms", "sms"),
)


def feature_conversion(m: ChannelModel) -> DataFrame:
    """Among free channel users: conversion with and without each of four features.

    One aggregate computes all four features; ``inline`` turns it into four rows.
    """
    free = m.t.accounts.filter(F.col("primary_plan_type") == m.cfg.free_plan).select("user_id")
    users = m.pop_users().join(free, "user_id", "left_semi")
    f = m.with_facts(users, [flag for _, flag in FEATURES] + ["converted"])
    conv = F.col("converted")
    aggs = []
    for i, (_, flag) in enumerate(FEATURES):
        has = F.col(flag)
        aggs += [
            count_where(has).alias(f"w_{i}"),
            count_where(has & conv).alias(f"cw_{i}"),
            count_where(~has).alias(f"wo_{i}"),
            count_where(~has & conv).alias(f"cwo_{i}"),
        ]
    structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(f"w_{i}").alias("w"),
            F.col(f"cw_{i}").alias("cw"),
            F.col(f"wo_{i}").alias("wo"),
            F.col(f"cwo_{i}").alias("cwo"),
        )
        for i, (name, _) in enumerate(FEATURES)
    ]
    rows = f.agg(*aggs).select(F.inline(F.array(*structs)))
    return rows.select(
        "feature",
        F.col("w").alias("users_with_feature"),
        F.col("cw").alias("converted_with_feature"),
        pct("cw", "w").alias("conversion_rate_with"),
        pct("cwo", "wo").alias("conversion_rate_without"),
    )


def product_stacking(m: ChannelModel) -> DataFrame:
    """Weekly-active share of channel users by how many of four products they use."""
    products = ["segment", "automation", "sms", "email"]
    f = m.with_facts(m.pop_users(), products + ["active"])
    count = sum((F.col(p).cast("int") for p in products[1:]), F.col(products[0]).cast("int"))
    return (
        f.groupBy(count.alias("product_count"))
        .agg(F.count(F.lit(1)).alias("users"), count_where(F.col("active")).alias("wau_users"))
        .withColumn("wau_pct", pct("wau_users", "users"))
    )


def weekly_cohort_retention(m: ChannelModel) -> DataFrame:
    """Per channel and Sunday connection week: cohort size and members weekly active
    exactly k weeks later, for each configured offset.

    Members are distinct (user, channel, cohort week). Each member is expanded
    to its target weeks and equi-joined on (user_id, week) with the distinct
    active weeks, so the join is one-to-one and balanced on both keys.
    """
    offsets = list(m.cfg.retention_offsets)
    members = m.pop().select(
        "user_id", "channel", sunday_week(utc_date("created_at")).alias("cohort_week")
    ).distinct()
    active = (
        m.t.weekly_activity.filter(F.col("wau") & m.tracked())
        .select("user_id", "week", F.lit(True).alias("_hit"))
        .distinct()
        .hint("merge")
    )
    targets = members.select(
        "user_id",
        "channel",
        "cohort_week",
        F.explode(F.array(*[F.lit(k) for k in offsets])).alias("k"),
    ).withColumn("week", F.date_add(F.col("cohort_week"), F.col("k") * 7))
    hits = targets.join(active, ["user_id", "week"], "inner")
    sizes = members.groupBy("channel", "cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = hits.groupBy("channel", "cohort_week").agg(
        *[count_where(F.col("k") == k).alias(f"week_{k}") for k in offsets]
    )
    out = sizes.join(retained, ["channel", "cohort_week"], "left")
    return out.select(
        "channel",
        "cohort_week",
        "cohort_size",
        *[F.coalesce(F.col(f"week_{k}"), F.lit(0)).cast("long").alias(f"week_{k}") for k in offsets],
    )


def churn_timing(m: ChannelModel) -> DataFrame:
    """Disconnected connections bucketed by days from connecting to disconnecting.

    Units are distinct (user, channel, connect date, delete date); a NULL
    delete date counts in the total only.
    """
    e1, e2, e3 = m.cfg.churn_edges
    units = (
        m.pop()
        .filter(F.col("is_deleted"))
        .select(
            "user_id",
            "channel",
            utc_date("created_at").alias("c"),
            utc_date("deleted_at").alias("d"),
        )
        .distinct()
    )
    days = F.datediff("d", "c")
    return units.groupBy("channel").agg(
        F.count(F.lit(1)).alias("total_churned"),
        count_where(days <= e1).alias("churned_week1"),
        count_where((days > e1) & (days <= e2)).alias("churned_month1"),
        count_where((days > e2) & (days <= e3)).alias("churned_month2"),
        count_where(days > e3).alias("churned_after_60d"),
        round_half_up(F.avg(days), 1).alias("avg_days_to_churn"),
    )


__all__ = [
    "activation_funnel",
    "activation_funnel_strict",
    "time_to_value",
    "feature_conversion",
    "product_stacking",
    "weekly_cohort_retention",
    "churn_timing",
]
