"""The tracked population and the per-user facts every channel report shares.

Design: every activity source is reduced to one row per user *before* it meets
the population. Rows of users outside it are dropped at the scan by a compact
filter, since the population is a small part of all accounts. All requested
facts are projected from their sources, unioned and aggregated by a single
``groupBy(user_id)``; Spark's partial aggregation collapses each partition's rows
per user before the shuffle, so an account that owns a large share of a table
sends a handful of rows, not millions.
The population side is also at user (or user x channel) grain, so every join
that follows is one-to-one or one-to-few on ``user_id`` and cannot explode.
These joins sort and merge: few columns of many users look small enough to
broadcast, but the driver would hold a hash table of all users for each of them.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, time, timezone
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_REPORT, ReportConfig
from ..functions.exprs import lit_date, utc_date
from ..functions.joins import among_keys
from ..functions.versions import is_written
from ..sources.tables import Tables

# (source, condition, aggregation, value) per fact; see ``fact_specs``.
ANY, SUM, MIN = "any", "sum", "min"

# Boolean per-user flags shared by the reports, in output order.
FLAG_FACTS = (
    "active",
    "segment",
    "email",
    "automation",
    "sms",
    "tx_email",
    "chat",
    "converted",
    "churned",
    "disconnected",
)


def start_ts(cfg: ReportConfig) -> F.Column:
    """Midnight UTC of the report start date, as a timestamp literal."""
    return F.lit(datetime.combine(cfg.start, time(0, 0), timezone.utc))


def fact_specs(cfg: ReportConfig) -> dict[str, tuple[str, F.Column, str, F.Column | None]]:
    start = lit_date(cfg.start)
    is_segment = F.col("action_type").contains(cfg.segment_marker)
    seg_since = (F.col("action_date") >= start) & is_segment
    w_from, w_to = cfg.upgrade_window
    seg_window = (
        (F.col("action_date") >= lit_date(w_from)) & (F.col("action_date") < lit_date(w_to)) & is_segment
    )
    seg_recent = (F.col("action_date") >= lit_date(cfg.behavior_since)) & is_segment
    email_since = F.col("send_date") >= start
    email_delivered = email_since & (F.col("sends.delivered") > 0)
    return {
        "segment": ("segment_actions", seg_since, ANY, None),
        "seg_actions": ("segment_actions", seg_since, SUM, F.col("all_action_count")),
        "first_segment": ("segment_actions", seg_since, MIN, F.col("action_date")),
        "segment_recent": ("segment_actions", seg_recent, ANY, None),
        "segment_window": ("segment_actions", seg_window, ANY, None),
        "all_actions": (
            "segment_actions",
            F.col("action_date") >= start,
            SUM,
            F.col("all_action_count"),
        ),
        "email_any": ("email_sends", email_since, ANY, None),
        "delivered": ("email_sends", email_since, SUM, F.col("sends.delivered")),
        "email": ("email_sends", email_delivered, ANY, None),
        "first_email": ("email_sends", email_delivered, MIN, F.col("send_date")),
        "automation": ("journeys", F.lit(True), ANY, None),
        "journey_count": ("journeys", F.lit(True), SUM, F.lit(1).cast("long")),
        "sms": (
            "sms_rollup",
            F.col("metrics.message.outbound.delivered_message_count") > 0,
            ANY,
            None,
        ),
        "tx_email": ("transactional_sends", F.col("sent") > 0, ANY, None),
        "chat": (
            "outreach_rollup",
            F.col("is_chat_outreach") & (F.col("delivery_metrics.total_messages_delivered") > 0),
            ANY,
            None,
        ),
        "converted": (
            "billing_orders",
            F.col("new_conversion") & (F.col("ordered_at") >= start_ts(cfg)),
            ANY,
            None,
        ),
        "churned": ("churn_details", F.lit(True), ANY, None),
        "active": (
            "weekly_activity",
            F.col("wau") & (F.col("week") == lit_date(cfg.active_week)),
            ANY,
            None,
        ),
        "became_wau": ("weekly_activity", F.col("wau") & (F.col("week") >= start), ANY, None),
        "disconnected": ("pop", F.col("is_deleted"), ANY, None),
    }


# The most 64-bit words of the filter that every source gets: 1 MB, as one plan holds a copy for each source.
FILTER_WORDS = 1 << 17

# Facts that reports also read of users outside the population.
WIDE_FACTS = ("segment_window", "converted")
# Facts that depend on the run date.
DATED_FACTS = ("active",)

# Every fact ``fact_specs`` defines, in a fixed order.
ALL_FACTS = (
    "segment",
    "seg_actions",
    "first_segment",
    "segment_recent",
    "segment_window",
    "all_actions",
    "email_any",
    "delivered",
    "email",
    "first_email",
    "automation",
    "journey_count",
    "sms",
    "tx_email",
    "chat",
    "converted",
    "churned",
    "active",
    "became_wau",
    "disconnected",
)


class ChannelModel:
    """Population, snapshot and user facts of one report configuration.

    Reports are functions of a ``ChannelModel``. A weekly run calls
    ``materialize`` once so that all reports read the same written frames
    instead of re-scanning and re-shuffling every source.
    """

    def __init__(self, tables: Tables, cfg: ReportConfig = DEFAULT_REPORT):
        self.t = tables
        self.cfg = cfg
        self._materialized: dict[str, DataFrame] = {}
        self._tracked: F.Column | None = None

    @property
    def spark(self):
        return self.t.spark

    # -- population -------------------------------------------------------
    def pop(self) -> DataFrame:
        """Connections of the tracked type whose lower-cased, untrimmed name is tracked."""
        cfg = self.cfg
        return self.t.integrations.filter(
            (F.col("type") == cfg.tracked_type)
            & F.lower(F.col("name")).isin(list(cfg.tracked_channels))
        ).withColumn("channel", F.lower(F.col("name")))

    def members(self) -> DataFrame:
        """Distinct (user_id, channel) with the first and last UTC connect date.

        Written members also hold their users' snapshot and facts.
        """
        if "members" in self._materialized:
            return self._materialized["members"].hint("merge")
        return (
            self.pop()
            .groupBy("user_id", "channel")
            .agg(
                F.min(utc_date("created_at")).alias("first_connect"),
                F.max(utc_date("created_at")).alias("last_connect"),
            )
            .hint("merge")
        )

    def pop_users(self) -> DataFrame:
        """Distinct users of the population, counted once across channels."""
        members = self.members()
        if "first_of_user" in members.columns:
            return members.filter("first_of_user").drop("channel", "first_connect", "last_connect", "first_of_user")
        return members.select("user_id").distinct()

    def tracked(self) -> F.Column:
        """A condition on ``user_id`` that holds for the population and few others."""
        if self._tracked is None:
            self._tracked = among_keys(self._materialized.get("members", self.pop()).select("user_id"), "user_id", FILTER_WORDS)
        return self._tracked

    # -- snapshot ---------------------------------------------------------
    def snapshot(self, month=None) -> DataFrame:
        """Monthly profile rows of one month, one per user (repeats are copies)."""
        if month is None and "snapshot" in self._materialized:
            return self._materialized["snapshot"].hint("merge")
        m = month or self.cfg.snapshot_month
        return (
            self.t.monthly_profiles.filter(F.col("month") == lit_date(m)).dropDuplicates(["user_id"]).hint("merge")
        )

    # -- user facts -------------------------------------------------------
    def activity(self, facts, everyone=()) -> DataFrame:
        """One row per user holding the requested facts (booleans are never NULL).

        Facts named in ``everyone`` are true to all users, the others to users of the
        population; rows of further users may be there, with some of their facts.
        """
        facts = tuple(dict.fromkeys(facts))
        held = self._materialized.get("activity")
        if held is not None and set(everyone) <= set(WIDE_FACTS) and set(facts) <= set(held.columns):
            return held.select("user_id", *facts).hint("merge")
        specs = fact_specs(self.cfg)
        return self._reduced({n: specs[n] for n in facts}, everyone).hint("merge")

    def _reduced(self, specs: dict[str, tuple], everyone) -> DataFrame:
        """One row per user with the facts that ``specs`` describe."""
        by_source: dict[str, list[str]] = {}
        for name, spec in specs.items():
            by_source.setdefault(spec[0], []).append(name)
        branches = []
        for source, names in by_source.items():
            df = self.pop() if source == "pop" else self.t[source]
            keep = reduce(lambda a, b: a | b, [specs[n][1] for n in names])
            narrow = [n for n in names if n not in everyone]
            if narrow and source != "pop":
                wide = [specs[n][1] for n in names if n in everyone]
                keep = keep & reduce(lambda a, b: a | b, wide, self.tracked())
            cols = []
            for n in names:
                _, cond, kind, value = specs[n]
                cols.append((cond if kind == ANY else F.when(cond, value)).alias(n))
            branches.append(
                # NULL conditions drop the row, as a filter does; kept bare so
                # the date and type predicates reach the Parquet scan.
                df.filter(F.col("user_id").isNotNull() & keep).select("user_id", *cols)
            )
        if not branches:
            return self.pop_users()
        unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), branches)
        merged = {ANY: lambda n: F.coalesce(F.bool_or(n), F.lit(False)), SUM: F.sum, MIN: F.min}
        return unioned.groupBy("user_id").agg(*[merged[spec[2]](n).alias(n) for n, spec in specs.items()])

    def share(self, facts) -> "ChannelModel":
        """A model whose reports all read one fact frame holding ``facts``.

        Used when several reports are combined in one plan: they then share
        one scan and shuffle of each source (Spark reuses the exchange).
        """
        model = ChannelModel(self.t, self.cfg)
        model._materialized = dict(self._materialized)
        if "activity" not in model._materialized:
            model._materialized["activity"] = self.activity(facts, WIDE_FACTS)
        model._materialized.setdefault("members", self.members())
        model._materialized.setdefault("snapshot", self.snapshot())
        return model

    def with_facts(self, frame: DataFrame, facts, everyone: bool = False) -> DataFrame:
        """Left-join user facts to a frame keyed by user_id; absent users get false flags.

        ``everyone`` says that the frame has users outside the population.
        """
        facts = tuple(dict.fromkeys(facts))
        if set(facts) <= set(frame.columns):
            return frame
        specs = fact_specs(self.cfg)
        joined = frame.join(self.activity(facts, facts if everyone else ()), "user_id", "left")
        fixed = {
            n: F.coalesce(F.col(n), F.lit(False)) for n in facts if specs[n][2] == ANY
        }
        return joined.withColumns(fixed) if fixed else joined

    def with_snapshot(self, frame: DataFrame, cols) -> DataFrame:
        if set(cols) <= set(frame.columns):
            return frame
        snap = self.snapshot().select("user_id", *cols)
        return frame.join(snap, "user_id", "left")

    # -- sharing ----------------------------------------------------------
    def materialize(self, folder: str) -> "ChannelModel":
        """Write members, snapshot and all user facts once and read them back.

        The written tables cut the lineage, so the 23 reports of a run reuse
        one scan and one shuffle of each source. Members are joined with their
        snapshot and facts before, so that most reports join nothing.
        """
        return self.materialize_dates([self.cfg], folder)[0]

    def materialize_dates(self, configs: list[ReportConfig], folder: str) -> list["ChannelModel"]:
        """As ``materialize``, for one model per configuration, which differ in their dates only.

        Each source is read once for all dates: facts that depend on the date are
        further columns of the same table, and profiles of all months are one table.
        Parts that an earlier call wrote to ``folder`` in full are kept.
        """
        spark = self.spark
        every = fact_specs(self.cfg)
        specs = {n: every[n] for n in ALL_FACTS if n not in DATED_FACTS}
        for cfg in configs:
            specs |= {f"{n}@{cfg.active_week}": fact_specs(cfg)[n] for n in DATED_FACTS}
        months = sorted({cfg.snapshot_month for cfg in configs})
        profiles = self.t.monthly_profiles.filter(F.col("month").isin(months)).dropDuplicates(["user_id", "month"])

        def write(name: str, frame: DataFrame) -> DataFrame:
            path = os.path.join(folder, name)
            if not is_written(spark, path):
                frame.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)

        members = write("members", self.members())
        known = ChannelModel(self.t, self.cfg)
        known._materialized = {"members": members}
        with ThreadPoolExecutor(max_workers=2) as pool:
            parts = {"snapshot": profiles, "activity": known._reduced(specs, WIDE_FACTS)}
            snapshots, activity = pool.map(write, parts, parts.values())

        def described(month) -> DataFrame:
            """Members with their profile of one month and all facts."""
            profile = snapshots.filter(F.col("month") == lit_date(month)).drop("month").hint("merge")
            users = members.join(profile, "user_id", "left").join(activity.hint("merge"), "user_id", "left")
            flags = {n: F.coalesce(F.col(f"`{n}`"), F.lit(False)) for n, spec in specs.items() if spec[2] == ANY}
            first = F.row_number().over(Window.partitionBy("user_id").orderBy("channel")) == 1
            return users.withColumns(flags | {"first_of_user": first})

        users = {month: write(f"users-{month}", described(month)) for month in months}
        models = []
        for cfg in configs:
            model = ChannelModel(self.t, cfg)
            undated = [c for c in users[cfg.snapshot_month].columns if "@" not in c]
            dated = [F.col(f"`{n}@{cfg.active_week}`").alias(n) for n in DATED_FACTS]
            model._materialized = {
                "members": users[cfg.snapshot_month].select(*undated, *dated),
                "snapshot": snapshots.filter(F.col("month") == lit_date(cfg.snapshot_month)),
                "activity": activity.select("user_id", *(n for n in ALL_FACTS if n not in DATED_FACTS), *dated),
            }
            models.append(model)
        return models


def user_feature_flags(m: ChannelModel) -> DataFrame:
    """One row per (user, channel) with every flag the reports share.

    plan is the snapshot plan or ``free``; analyzer and eligible come from the
    snapshot; the rest are activity facts. No flag is ever NULL.
    """
    frame = m.with_snapshot(m.members().select("user_id", "channel"), ["monthly_plan", "analyzer_enabled", "email_inline"])
    frame = m.with_facts(frame, FLAG_FACTS)
    return frame.select(
        "user_id",
        "channel",
        F.coalesce(F.col("monthly_plan"), F.lit(m.cfg.free_plan)).alias("plan"),
        F.coalesce(F.col("analyzer_enabled"), F.lit(False)).alias("analyzer"),
        F.coalesce(F.col("email_inline"), F.lit(False)).alias("eligible"),
        *FLAG_FACTS,
    )
