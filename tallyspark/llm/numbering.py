"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.shared import written


def numbered(frame: DataFrame, group: str, number: str, name: str) -> tuple[DataFrame, DataFrame]:
    """``frame`` with ``number``, counting from 0 within ``group``, and the rows per group.

    The frame is written to the shared folder with the block each row came from;
    numbers continue from block to block by the blocks' counts. So a group that
    holds most rows is numbered by many tasks, and no row is read in two orders.
    """
    kept = frame.columns
    rows = written(
        frame.withColumns({"_block": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), name
    )
    blocks = rows.groupBy(group, "_block").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_block")
    starts = blocks.select(group, "_block", (F.sum("_rows").over(before) - F.col("_rows")).alias("_start"))
    inside = Window.partitionBy(group, "_block").orderBy("_at")
    result = (
        rows.withColumn("_place", F.row_number().over(inside))
        .join(starts, [group, "_block"])
        .select(*kept, (F.col("_start") + F.col("_place") - 1).alias(number))
    )
    return result, blocks.groupBy(group).agg(F.sum("_rows").alias("rows"))
