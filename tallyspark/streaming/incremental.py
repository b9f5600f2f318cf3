"""Incrementally maintained report tables fed by Structured Streaming.

Pattern: a stateful streaming aggregation in ``update`` mode (no watermark,
so a row arriving any number of days late still updates its own group) whose
changed rows are written by ``foreachBatch`` to ``<out>/updates/batch_id=<n>``
in overwrite mode. A micro-batch replayed after a restart rewrites its own
folder, so nothing is lost or counted twice; the checkpoint holds source
offsets and aggregation state. Reading the table keeps the latest row per key.

State grows with the number of groups (channel x day, or users); on a
cluster run these queries with the RocksDB state store provider.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..config import DEFAULT_REPORT, ReportConfig
from ..functions.exprs import lit_date, utc_date
from ..sources.schemas import SOURCE_SCHEMAS


def source_stream(spark: SparkSession, folder: str, pattern: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one source table: every Parquet file under ``folder``
    matching ``pattern``, read with the table's declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option("basePath", folder)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(folder, pattern))


def daily_connection_counts(connections: DataFrame, cfg: ReportConfig = DEFAULT_REPORT) -> DataFrame:
    """Streaming connections and signups per raw tracked channel name and UTC day."""
    tracked = connections.filter(
        (F.col("type") == cfg.tracked_type) & F.lower(F.col("name")).isin(list(cfg.tracked_channels))
    )
    return tracked.groupBy(F.col("name").alias("channel"), utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("connections"), F.count("user_created_at").alias("new_signups")
    )


def first_activity(actions: DataFrame, emails: DataFrame, cfg: ReportConfig = DEFAULT_REPORT) -> DataFrame:
    """Streaming first segment date, segment action total and first delivered
    email date per user since start (either side NULL when absent)."""
    start = lit_date(cfg.start)
    seg = actions.filter(
        (F.col("action_date") >= start) & F.col("action_type").contains(cfg.segment_marker)
    ).select(
        "user_id",
        F.col("action_date").alias("first_segment_date"),
        F.col("all_action_count").alias("segment_actions"),
        F.lit(None).cast("date").alias("first_email_date"),
    )
    em = emails.filter((F.col("send_date") >= start) & (F.col("sends.delivered") > 0)).select(
        "user_id",
        F.lit(None).cast("date").alias("first_segment_date"),
        F.lit(None).cast("long").alias("segment_actions"),
        F.col("send_date").alias("first_email_date"),
    )
    return seg.unionByName(em).groupBy("user_id").agg(
        F.min("first_segment_date").alias("first_segment_date"),
        F.sum("segment_actions").alias("segment_actions"),
        F.min("first_email_date").alias("first_email_date"),
    )


class IncrementalTable:
    """An aggregate kept up to date from a stream; see the module docstring."""

    def __init__(self, folder: str, keys: list[str]):
        self.folder = folder
        self.keys = list(keys)
        self.updates = os.path.join(folder, "updates")
        self.checkpoint = os.path.join(folder, "_checkpoint")

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(self.updates, f"batch_id={batch_id}"))

    def start(self, aggregate: DataFrame, available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
        writer = (
            aggregate.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._write_batch)
        )
        if query_name:
            writer = writer.queryName(query_name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_available(self, aggregate: DataFrame) -> None:
        """Process every row available now, then stop."""
        q = self.start(aggregate, available_now=True)
        q.awaitTermination()

    def read(self, spark: SparkSession, schema_of: DataFrame | None = None) -> DataFrame:
        """The latest row of every key over all written micro-batches."""
        try:
            log = spark.read.parquet(self.updates)
        except AnalysisException:
            if schema_of is None:
                raise
            return spark.createDataFrame([], schema_of.schema)
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
