"""Analysis recipes over orders and activity: monthly growth, monthly cohorts,
running totals, threshold alerts and row-level filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shared import written
from ..functions.exprs import round_half_up, utc_date


def _month(ts) -> F.Column:
    return F.trunc(utc_date(ts), "month")


def monthly_growth(orders: DataFrame, since) -> DataFrame:
    """Orders, customers and revenue per UTC month from ``since`` on, with revenue
    growth over the latest earlier month present (NULL first or when that is 0)."""
    monthly = (
        orders.filter(F.col("ordered_at") >= F.lit(since))
        .groupBy(_month("ordered_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_distinct("user_id").alias("unique_customers"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        )
    )
    # One row per month: a global ordering window over a bounded frame.
    prev = F.lag("revenue").over(Window.orderBy("month"))
    growth = F.when(prev != 0, round_half_up((F.col("revenue") - prev) * 100.0 / prev, 1))
    return monthly.withColumn("growth_pct", growth)


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Distinct customers per first-order month and order month, with total
    calendar months between them (no wrap at 12).

    Orders are first reduced to distinct (user, month), so an account with
    many orders contributes one row per active month to the join.
    """
    um = orders.select("user_id", _month("ordered_at").alias("order_month")).distinct()
    first = um.groupBy("user_id").agg(F.min("order_month").alias("cohort_month"))
    j = um.join(first, "user_id")
    return j.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("customers")
    ).select(
        "cohort_month",
        "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
        "customers",
    )


def running_totals(
    orders: DataFrame,
    key: str = "user_id",
    ts: str = "ordered_at",
    tie: str = "order_id",
    value: str = "amount",
    partitions: int | None = None,
) -> DataFrame:
    """Per key, each row's running sum of ``value`` over rows at or before its
    time (rows at the same instant share the total) and the previous row's
    value in (time, tie) order.

    A distributed prefix sum: rows are range-partitioned on (key, time), so a
    key with a large share of the rows spans many tasks while equal (key,
    time) rows stay together. Each block computes its running sum locally;
    the sums and last values of the key's earlier blocks (a few rows per key)
    are added on afterwards.
    """
    spark = orders.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written, so that both branches below read the same blocks.
    ranged = written(orders.repartitionByRange(n, F.col(key), F.col(ts)).withColumn("_pid", F.spark_partition_id()), "totals")
    order_key = F.struct(F.col(ts), F.col(tie))
    blocks = ranged.groupBy("_pid", key).agg(
        F.sum(value).alias("_bsum"),
        F.max_by(F.col(value), order_key).alias("_blast"),
    )
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("_pid").alias("_opid"),
        F.col(key).alias("_okey"),
        F.sum("_bsum").over(earlier).alias("_offset"),
        F.lag("_blast").over(Window.partitionBy(key).orderBy("_pid")).alias("_prev_last"),
        (F.row_number().over(Window.partitionBy(key).orderBy("_pid")) > 1).alias("_has_prev"),
    )
    in_block = Window.partitionBy("_pid", key)
    local_sum = F.sum(value).over(
        in_block.orderBy(F.col(ts)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seq = in_block.orderBy(F.col(ts), F.col(tie))
    local = ranged.select(
        "*",
        local_sum.alias("_local"),
        F.lag(value).over(seq).alias("_lag"),
        F.row_number().over(seq).alias("_rn"),
    )
    # A NULL key is a key: block offsets join NULL-safe.
    j = local.join(offsets, (F.col("_pid") == F.col("_opid")) & F.col(key).eqNullSafe(F.col("_okey")), "left")
    running = F.when(
        F.col("_local").isNull() & F.col("_offset").isNull(), F.lit(None).cast("double")
    ).otherwise(F.coalesce(F.col("_local"), F.lit(0.0)) + F.coalesce(F.col("_offset"), F.lit(0.0)))
    prev = F.when(F.col("_rn") == 1, F.when(F.col("_has_prev"), F.col("_prev_last"))).otherwise(F.col("_lag"))
    return j.select(tie, key, ts, value, running.alias("running_total"), prev.alias("prev_amount"))


def threshold_alerts(orders: DataFrame, target: float, ratio: float = 0.9) -> DataFrame:
    """UTC days whose revenue fell below ``target x ratio``, with the gap to target."""
    daily = orders.groupBy(utc_date("ordered_at").alias("day")).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("actual")
    )
    return daily.filter(F.col("actual") < target * ratio).select(
        "day",
        "actual",
        F.lit(float(target)).alias("target"),
        round_half_up((F.lit(float(target)) - F.col("actual")) * 100.0 / target, 1).alias("pct_below"),
    )


def row_level_filter(df: DataFrame, entitlements: DataFrame, viewer: str, column: str = "country") -> DataFrame:
    """Rows whose ``column`` exactly equals a value entitled to ``viewer``.

    The entitlement table is small and bounded (one row per viewer grant), so
    it is broadcast to a semi join; repeated rows stay repeated.
    """
    allowed = entitlements.filter(F.col("viewer") == viewer).select(F.col("value").alias("_allowed")).distinct()
    return df.join(F.broadcast(allowed), F.col(column) == F.col("_allowed"), "left_semi")


__all__ = [
    "monthly_cohort_retention",
    "monthly_growth",
    "row_level_filter",
    "running_totals",
    "threshold_alerts",
]
