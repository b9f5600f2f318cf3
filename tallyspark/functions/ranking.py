"""Numbering all rows of a table in order without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import written


def numbered(df: DataFrame, order: list[Column], name: str) -> tuple[DataFrame, int]:
    """``df`` with each row's 0-based place in ``order``, and the number of rows.

    Rows are range-partitioned and written with their partition, so every
    later read sees the same partitions; a partition's places start after the
    rows of the partitions before it. ``order`` should leave no ties.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = written(df.repartitionByRange(parts, *order).withColumn("_block", F.spark_partition_id()), "numbered")
    # One row per partition.
    sizes = blocks.groupBy("_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_block").orderBy(*order)) - 1
    places = blocks.withColumn("_inside", inside).join(F.broadcast(starts), "_block")
    return places.withColumn(name, F.col("_start") + F.col("_inside")).drop("_block", "_start", "_inside"), blocks.count()
