"""The cluster's shared folder, and tables written there to cut a plan's lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate and result tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local-mode session (a laptop) gets a private
    temporary folder registered as its checkpoint folder; on a cluster this is
    an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tallyspark-")
    sc.setCheckpointDir(folder)
    return folder


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a Parquet table in a new shared folder, read back.

    The rows are computed once and survive lost executors; every reader of the
    returned frame sees the same rows. Each call takes a folder of its own
    under ``<shared root>/tallyspark/intermediate``.
    """
    spark = frame.sparkSession
    path = f"{shared_root(spark)}/tallyspark/intermediate/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
