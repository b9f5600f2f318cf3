"""One row per account and day across all products, kept as a written table.

The table is split by month. Each run compares a fingerprint of every month's
source rows with the one of the last run and computes only the months that
changed, so late rows are taken in and all other days stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import utc_date
from ..sources.tables import Tables, is_folder

COUNTS = (
    "segment_actions", "other_actions", "emails_delivered", "sms_delivered", "transactional_sent", "chat_delivered",
    "automations", "connections", "orders",
)


def _sources(segment_marker: str) -> dict[str, tuple[F.Column, dict[str, F.Column]]]:
    """Per source table, a row's day and what it adds to which measure."""
    one = F.lit(1).cast("long")
    is_segment = F.coalesce(F.col("action_type").contains(segment_marker), F.lit(False))
    actions = F.col("all_action_count")
    return {
        "segment_actions": (
            F.col("action_date"),
            {"segment_actions": F.when(is_segment, actions), "other_actions": F.when(~is_segment, actions)},
        ),
        "email_sends": (F.col("send_date"), {"emails_delivered": F.col("sends.delivered")}),
        "sms_rollup": (F.col("day"), {"sms_delivered": F.col("metrics.message.outbound.delivered_message_count")}),
        "transactional_sends": (F.col("day"), {"transactional_sent": F.col("sent")}),
        "outreach_rollup": (
            F.col("day"),
            {"chat_delivered": F.when(F.col("is_chat_outreach"), F.col("delivery_metrics.total_messages_delivered"))},
        ),
        "journeys": (utc_date("created_at"), {"automations": one}),
        "integrations": (utc_date("created_at"), {"connections": one}),
        "billing_orders": (utc_date("ordered_at"), {"orders": one, "revenue": F.col("amount").try_cast("decimal(18,2)")}),
    }


def day_facts(t: Tables, months: list | None = None, segment_marker: str = "segment") -> DataFrame:
    """The facts of the given months (all when None). Exact repeats of a source row
    count once; rows without an account are left out."""
    parts = []
    for name, (day, measures) in _sources(segment_marker).items():
        rows = t[name].filter(F.col("user_id").isNotNull() & day.isNotNull())
        if months is not None:
            rows = rows.filter(F.trunc(day, "month").isin(months))
        parts.append(rows.distinct().select("user_id", day.alias("day"), *[m.alias(n) for n, m in measures.items()]))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy("user_id", "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS],
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def _fingerprints(t: Tables, segment_marker: str) -> dict:
    """Per month, the number of source rows and the sum of their hashes."""
    parts = [
        t[name].select(
            F.trunc(day, "month").alias("month"), F.xxhash64(F.lit(name), *t[name].columns).cast("decimal(38,0)").alias("h")
        )
        for name, (day, _) in _sources(segment_marker).items()
    ]
    months = reduce(DataFrame.unionByName, parts).groupBy("month").agg(F.count("h").alias("n"), F.sum("h").alias("h"))
    # One row per calendar month.
    return {r["month"]: f"{r['n']}:{r['h']}" for r in months.filter("month is not null").collect()}


def update_day_facts(t: Tables, folder: str, segment_marker: str = "segment") -> DataFrame:
    """Bring the fact table under ``folder`` up to date and return it.

    Source rows without an account are set aside as JSON text under
    ``unowned``. The fingerprints are written last: a run that stops before
    that computes the same months again.
    """
    spark = t.spark
    facts, unowned, seen = f"{folder}/facts", f"{folder}/unowned", f"{folder}/fingerprints"
    before = {}
    if is_folder(spark, seen):
        before = {r["month"]: r["fingerprint"] for r in spark.read.schema("fingerprint string, month date").parquet(seen).collect()}
    now = _fingerprints(t, segment_marker)
    changed = sorted(m for m, f in now.items() if before.get(m) != f)

    def replace_months(df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)

    if changed or not before:
        month = F.trunc("day", "month").alias("month")
        replace_months(day_facts(t, changed, segment_marker).select("*", month).repartition("month", F.pmod("user_id", F.lit(64))), facts)
        aside = [
            t[name].filter(F.col("user_id").isNull() & F.trunc(day, "month").isin(changed)).select(
                F.lit(name).alias("source"), F.to_json(F.struct("*")).alias("row"), F.trunc(day, "month").alias("month")
            )
            for name, (day, _) in _sources(segment_marker).items()
        ]
        replace_months(reduce(DataFrame.unionByName, aside), unowned)
        replace_months(spark.createDataFrame([(now[m], m) for m in changed], "fingerprint string, month date"), seen)
    columns = "user_id long, day date, " + ", ".join(f"{c} long" for c in COUNTS) + ", revenue double, month date"
    # Months whose source rows were all withdrawn have no facts any more.
    return spark.read.schema(columns).parquet(facts).filter(F.col("month").isin(list(now))).drop("month")


__all__ = ["day_facts", "update_day_facts"]
