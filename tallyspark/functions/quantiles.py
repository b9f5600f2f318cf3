"""Exact quantiles of groups of any size, without sorting or shuffling their values.

``exact_quantiles`` returns, per group, the quantiles interpolated at
position (n - 1) p of the sorted values (0-based), like a sorted-list
computation, but by narrowing down where they lie:

1. a histogram counts each group's values in narrow ranges; tasks count for
   themselves, so only ranges and counts are shuffled;
2. running totals over the ranges tell in which range each wanted value lies,
   and its rank there; ranges of a single value are settled;
3. only values in the remaining ranges, at most a few in ten thousand of evenly
   spread ones, are counted one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import among_keys
from .shared import written

# So many ranges are sent to all tasks; more are looked up by a filter.
SENT_RANGES = 10_000
# Ranges per factor of e: neighbouring values differ by less than one part in so many.
FINENESS = 4096


def value_range(value: Column) -> Column:
    """Number of the range that a double lies in; never smaller for a larger value. NaN is the largest."""
    size = F.floor(F.least(F.ln(F.abs(value)), F.lit(710.0)) * FINENESS).cast("long") + 800 * FINENESS
    return F.when(F.isnan(value), F.lit(2000 * FINENESS)).when(value > 0, size).when(value < 0, -size).otherwise(0).cast("long")


def exact_quantiles(df: DataFrame, group: str, value: str, probabilities) -> DataFrame:
    """(group, p, quantile) for each probability; NULL values are ignored, and a NULL group is a group."""
    number = F.col(value).cast("double")
    rows = df.filter(F.col(value).isNotNull()).select(F.col(group).alias("g"), number.alias("v"), value_range(number).alias("range"))
    rows = rows.withColumn("place", F.xxhash64("g", "range"))
    histogram = written(rows.groupBy("g", "range", "place").agg(F.count("v").alias("n"), F.min("v").alias("least"), F.max("v").alias("most")), "histogram")
    in_group = Window.partitionBy("g")
    # The values wanted of each group: those at the ranks on either side of each position.
    position = (F.col("total") - 1).cast("double") * F.col("p")
    ranges = histogram.withColumns({"end": F.sum("n").over(in_group.orderBy("range")), "total": F.sum("n").over(in_group)})
    wanted = (
        ranges.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probabilities])))
        .withColumn("upper", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("rank", F.when(F.col("upper"), F.ceil(position)).otherwise(F.floor(position)) - (F.col("end") - F.col("n")))
        .filter((F.col("rank") >= 0) & (F.col("rank") < F.col("n")))
        .select("g", "range", "place", "p", "upper", "rank", "least", "most", (position - F.floor(position)).alias("part"))
    )
    found = wanted.filter("least = most").select("g", "p", "upper", "part", F.col("least").alias("v"))
    open_ = wanted.filter("least < most")
    if still_open := open_.count():
        few = still_open <= SENT_RANGES
        near = rows.join(F.broadcast(open_.select("place").distinct()), "place", "left_semi") if few else rows.filter(among_keys(open_, "place"))
        counts = near.groupBy("place", "g", "range", "v").agg(F.count("*").alias("n"))
        placed = counts.withColumn("end", F.sum("n").over(Window.partitionBy("place", "g", "range").orderBy("v"))).alias("a")
        same = (F.col("a.place") == F.col("b.place")) & F.col("a.g").eqNullSafe(F.col("b.g")) & (F.col("a.range") == F.col("b.range"))
        there = (F.col("rank") >= F.col("end") - F.col("n")) & (F.col("rank") < F.col("end"))
        found = found.unionByName(placed.join(open_.alias("b"), same & there).select("b.g", "p", "upper", "part", "a.v"))
    lower, upper = (F.max(F.when(F.col("upper") == side, F.col("v"))) for side in (False, True))
    between = F.when(lower == upper, lower).otherwise(lower + F.max("part") * (upper - lower))
    return found.groupBy(F.col("g").alias(group), "p").agg(between.alias("quantile"))


def quantile_columns(quantiles: DataFrame, group: str, names: dict[float, str]) -> DataFrame:
    """One row per group with a column per probability."""
    return quantiles.groupBy(group).agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n) for p, n in names.items()]
    )
