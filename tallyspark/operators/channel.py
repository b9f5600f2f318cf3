"""Channel reports: connections, plans, engagement, attachment, conversion,
cohort lift, churn and audience breakdowns of the tracked channels.

Each report is a function of a ``ChannelModel`` and returns a lazy DataFrame.
Counts of users are counts of rows after the inputs were reduced to user (or
user x channel) grain, which is what makes ``count_if`` equal to the distinct
counts the reports define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import count_where, lit_date, pct, round_half_up, utc_date
from .population import ChannelModel, start_ts


def daily_connections(m: ChannelModel) -> DataFrame:
    """Connections and account signups per raw channel name and UTC day."""
    return (
        m.pop()
        .groupBy(F.col("name").alias("channel"), utc_date("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("connections"),
            F.count("user_created_at").alias("new_signups"),
        )
    )


def channel_summary(m: ChannelModel) -> DataFrame:
    """Per raw name and type: users, connections, signups, active and churned rows,
    first and last connection and days since the first one."""
    agg = m.pop().groupBy("name", "type").agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.count(F.lit(1)).alias("total_connections"),
        F.count("user_created_at").alias("new_signups"),
        count_where(~F.col("is_deleted")).alias("active"),
        count_where(F.col("is_deleted")).alias("churned"),
        F.min("created_at").alias("first_connection"),
        F.max("created_at").alias("last_connection"),
    )
    return agg.select(
        "name",
        "type",
        "unique_users",
        "total_connections",
        "new_signups",
        pct("new_signups", "total_connections", 2).alias("signup_rate_pct"),
        "active",
        "churned",
        "first_connection",
        "last_connection",
        F.datediff(lit_date(m.cfg.as_of), utc_date("first_connection"))
        .cast("long")
        .alias("days_since_launch"),
    )


def _share_of_channel(df: DataFrame, users: str = "users", out: str = "pct") -> DataFrame:
    total = F.sum(users).over(Window.partitionBy("channel"))
    return df.withColumn(out, pct(F.col(users), total, 1))


def plan_distribution(m: ChannelModel) -> DataFrame:
    """Share of each channel's users by account plan; users without an account drop out."""
    accounts = m.t.accounts.select("user_id", "primary_plan_type").dropDuplicates(["user_id"])
    counts = (
        m.members()
        .join(accounts, "user_id", "inner")
        .groupBy("channel", "primary_plan_type")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    return _share_of_channel(counts).select("channel", "primary_plan_type", "users", "pct")


def engagement_by_tier(m: ChannelModel) -> DataFrame:
    """Weekly-active share of each channel's users by snapshot plan (NULL plan kept)."""
    f = m.with_facts(m.with_snapshot(m.members(), ["monthly_plan"]), ["active"])
    return (
        f.groupBy("channel", "monthly_plan")
        .agg(F.count(F.lit(1)).alias("total_users"), count_where(F.col("active")).alias("wau_users"))
        .withColumn("wau_pct", pct("wau_users", "total_users", 1))
    )


def eligible_engagement(m: ChannelModel) -> DataFrame:
    """Users eligible for the generated-content feature and the active share among them."""
    f = m.with_facts(m.with_snapshot(m.members(), ["email_inline"]), ["active"])
    eligible = F.coalesce(F.col("email_inline"), F.lit(False))
    return (
        f.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("total_users"),
            count_where(eligible).alias("eligible"),
            count_where(eligible & F.col("active")).alias("eligible_active"),
        )
        .withColumn("engagement_rate", pct("eligible_active", "eligible", 1))
    )


def product_attachment(m: ChannelModel) -> DataFrame:
    """All-time share of each channel's users on automations, SMS, transactional mail and chat."""
    facts = ["automation", "sms", "tx_email", "chat"]
    f = m.with_facts(m.members(), facts)
    agg = f.groupBy("channel").agg(
        F.count(F.lit(1)).alias("total"), *[count_where(F.col(x)).alias(x) for x in facts]
    )
    return agg.select(
        "channel",
        "total",
        pct("automation", "total").alias("automation_pct"),
        pct("sms", "total").alias("sms_pct"),
        pct("tx_email", "total").alias("tx_email_pct"),
        pct("chat", "total").alias("chat_pct"),
    )


def acquisition_conversion(m: ChannelModel) -> DataFrame:
    """Accounts created through each acquisition channel since start, converters and
    mean days to convert.

    The mean is over (signup row, conversion order) pairs. Instead of joining
    rows to rows, each user contributes ``signup_rows * sum(days)`` and
    ``signup_rows * count(days)``, which gives the same mean without the
    product of the two sides.
    """
    cfg = m.cfg
    signups = m.t.integrations.filter(
        (F.col("type") == cfg.tracked_type)
        & (F.col("user_created_at") >= start_ts(cfg))
        & F.lower(F.col("name")).isin(list(cfg.acquisition_channels))
    )
    per_user_name = signups.groupBy("name", "user_id").agg(F.count(F.lit(1)).alias("rows"))
    conv = (
        m.t.billing_orders.filter(F.col("new_conversion") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("days_from_signup_to_order").alias("day_sum"),
            F.count("days_from_signup_to_order").alias("day_n"),
        )
        .hint("merge")
    )
    j = per_user_name.join(conv, "user_id", "left")
    agg = j.groupBy(F.col("name").alias("channel")).agg(
        F.count(F.lit(1)).alias("total_signups"),
        F.count("day_n").alias("paid_conversions"),
        F.sum(F.col("rows") * F.col("day_sum")).alias("_s"),
        F.sum(F.col("rows") * F.col("day_n")).alias("_n"),
    )
    return agg.select(
        "channel",
        "total_signups",
        "paid_conversions",
        pct("paid_conversions", "total_signups", 2).alias("conversion_rate"),
        round_half_up(F.try_divide(F.col("_s").cast("double"), F.col("_n")), 1).alias(
            "avg_days_to_convert"
        ),
    )


def _two_cohorts(agg: DataFrame, names: tuple[str, str], fields: list[str]) -> DataFrame:
    """Turn one aggregate row with ``<field>_<i>`` columns into one row per cohort."""
    structs = [
        F.struct(F.lit(name).alias("cohort"), *[F.col(f"{f}_{i}").alias(f) for f in fields])
        for i, name in enumerate(names)
    ]
    return agg.select(F.inline(F.array(*structs)))


def treatment_lift(m: ChannelModel) -> DataFrame:
    """Segment and email usage of channel users with the analysis assistant against the rest.

    Always two rows. The mean actions and deliveries are over users that have
    qualifying rows with a non-NULL sum.
    """
    users = m.with_snapshot(m.pop_users(), ["analyzer_enabled"])
    f = m.with_facts(users, ["segment", "seg_actions", "email_any", "delivered"])
    treated = F.coalesce(F.col("analyzer_enabled"), F.lit(False))
    aggs = []
    for i, cond in enumerate((treated, ~treated)):
        aggs += [
            count_where(cond).alias(f"users_{i}"),
            count_where(cond & F.col("segment")).alias(f"seg_{i}"),
            count_where(cond & F.col("email_any")).alias(f"email_{i}"),
            F.avg(F.when(cond, F.col("seg_actions"))).alias(f"avg_seg_{i}"),
            F.avg(F.when(cond, F.col("delivered"))).alias(f"avg_del_{i}"),
        ]
    rows = _two_cohorts(
        f.agg(*aggs), ("with_analyzer", "without_analyzer"), ["users", "seg", "email", "avg_seg", "avg_del"]
    )
    return rows.select(
        "cohort",
        "users",
        pct("seg", "users").alias("segment_pct"),
        pct("email", "users").alias("email_pct"),
        round_half_up("avg_seg", 1).alias("avg_seg_actions"),
        round_half_up("avg_del", 0).alias("avg_emails"),
    )


def _paid_users(m: ChannelModel) -> DataFrame:
    return m.with_snapshot(m.pop_users(), ["monthly_plan"]).filter(F.col("monthly_plan").isNotNull())


def retention_by_behavior(m: ChannelModel) -> DataFrame:
    """Churn and disconnect rates of paid channel users split by recent segment activity."""
    f = m.with_facts(_paid_users(m), ["segment_recent", "churned", "disconnected"])
    behavior = F.when(F.col("segment_recent"), "segment_creators").otherwise("no_segment_activity")
    return (
        f.groupBy(behavior.alias("behavior"))
        .agg(
            F.count(F.lit(1)).alias("users"),
            count_where(F.col("churned")).alias("_c"),
            count_where(F.col("disconnected")).alias("_d"),
        )
        .select("behavior", "users", pct("_c", "users").alias("churn_pct"), pct("_d", "users").alias("disconnect_pct"))
    )


def platform_churn(m: ChannelModel) -> DataFrame:
    """One row: paid channel users, those with any churn record, and the rate."""
    f = m.with_facts(_paid_users(m), ["churned"])
    return f.agg(
        F.count(F.lit(1)).alias("total"), count_where(F.col("churned")).alias("churned")
    ).withColumn("churn_pct", pct("churned", "total"))


def upgrade_candidates(m: ChannelModel) -> DataFrame:
    """Assistant-enabled users of the lower plan, whether they were segmenting
    before (``segment_window``), and ``_up`` where they moved to the higher plan."""
    cfg = m.cfg
    base = (
        m.t.monthly_profiles.filter(
            (F.col("month") == lit_date(cfg.upgrade_base_month))
            & (F.col("monthly_plan") == cfg.upgrade_from_plan)
            & F.col("analyzer_enabled")
        )
        .select("user_id")
        .distinct()
    )
    upgraded = (
        m.snapshot().filter(F.col("monthly_plan") == cfg.upgrade_to_plan).select("user_id", F.lit(True).alias("_up"))
    )
    return m.with_facts(base, ["segment_window"], everyone=True).join(upgraded, "user_id", "left")


def upgrade_rate(m: ChannelModel) -> DataFrame:
    """Upgrade from one plan to another of assistant-enabled users, recent segmenters
    against the rest. Users missing from the later snapshot stay in the total."""
    cohort = F.when(F.col("segment_window"), "active_segmenters").otherwise("non_segmenters")
    return (
        upgrade_candidates(m)
        .groupBy(cohort.alias("cohort"))
        .agg(F.count(F.lit(1)).alias("total"), F.count("_up").alias("upgraded_premium"))
        .withColumn("upgrade_rate", pct("upgraded_premium", "total", 3))
    )


def free_user_cohorts(m: ChannelModel) -> DataFrame:
    """Free accounts with their first-match cohort: in_pop, with_analyzer or other,
    and whether they converted since start."""
    free = m.t.accounts.filter(F.col("primary_plan_type") == m.cfg.free_plan).select("user_id").distinct()
    in_pop = m.pop_users().select("user_id", F.lit(True).alias("_in_pop"))
    analyzer = (
        m.snapshot().filter(F.col("analyzer_enabled")).select("user_id", F.lit(True).alias("_analyzer"))
    )
    f = m.with_facts(free.join(in_pop, "user_id", "left").join(analyzer, "user_id", "left"), ["converted"], everyone=True)
    cohort = (
        F.when(F.col("_in_pop"), "in_pop").when(F.col("_analyzer"), "with_analyzer").otherwise("other")
    )
    return f.select("user_id", cohort.alias("cohort"), "converted")


def free_to_paid(m: ChannelModel) -> DataFrame:
    """Conversion of free accounts since start, by first-match cohort."""
    return (
        free_user_cohorts(m)
        .groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("free_users"), count_where(F.col("converted")).alias("converted"))
        .withColumn("conversion_rate", pct("converted", "free_users", 2))
    )


def plan_tier_metrics(m: ChannelModel) -> DataFrame:
    """Per channel and snapshot plan (NULL and missing become free): usage shares."""
    facts = ["active", "segment", "automation", "sms", "email"]
    f = m.with_facts(m.with_snapshot(m.members(), ["monthly_plan"]), facts)
    agg = f.groupBy(
        "channel", F.coalesce(F.col("monthly_plan"), F.lit(m.cfg.free_plan)).alias("plan")
    ).agg(F.count(F.lit(1)).alias("users"), *[count_where(F.col(x)).alias(x) for x in facts])
    return agg.select(
        "channel",
        "plan",
        "users",
        pct("active", "users").alias("wau_pct"),
        pct("segment", "users").alias("segment_pct"),
        pct("automation", "users").alias("automation_pct"),
        pct("sms", "users").alias("sms_pct"),
        pct("email", "users").alias("email_pct"),
    )


def industry_breakdown(m: ChannelModel) -> DataFrame:
    """Share of each channel's users by snapshot industry; missing or NULL is a group."""
    counts = (
        m.with_snapshot(m.members(), ["industry"])
        .groupBy("channel", "industry")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    return _share_of_channel(counts, out="pct_of_channel")


def value_segments(m: ChannelModel) -> DataFrame:
    """Per channel: users with a commerce level and high-value users."""
    f = m.with_snapshot(m.members(), ["ecomm_level", "is_high_value"])
    agg = f.groupBy("channel").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("ecomm_level").isNotNull() & (F.col("ecomm_level") != "")).alias("ecomm_users"),
        count_where(F.col("is_high_value")).alias("high_value_users"),
    )
    return agg.select(
        "channel",
        "total",
        "ecomm_users",
        pct("ecomm_users", "total").alias("ecomm_pct"),
        "high_value_users",
        pct("high_value_users", "total").alias("high_value_pct"),
    )


def _attribute_breakdown(m: ChannelModel, attr: str) -> DataFrame:
    counts = (
        m.with_snapshot(m.members(), [attr])
        .filter(F.col(attr).isNotNull())
        .groupBy("channel", attr)
        .agg(F.count(F.lit(1)).alias("users"))
    )
    return _share_of_channel(counts, out="pct_of_channel")


def geography_breakdown(m: ChannelModel) -> DataFrame:
    """Top channel-country rows by users (a global limit), with each country's share."""
    return (
        _attribute_breakdown(m, "country")
        .orderBy(F.col("channel").asc(), F.col("users").desc(), F.col("country").asc())
        .limit(m.cfg.geography_limit)
    )


def language_breakdown(m: ChannelModel) -> DataFrame:
    """Share of each channel's users by profile language (users without one dropped)."""
    return _attribute_breakdown(m, "language")
