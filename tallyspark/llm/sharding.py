"""Shards of a corpus by jump consistent hashing.

A row's shard depends on its key and the number of shards alone, so no ring or
assignment table is kept. With one more shard, each row either stays or moves
to the new shard, and about ``1 / (shards + 1)`` of the rows move.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .column_names import keeps_columns
from .numbering import numbered


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard in ``0 .. shards - 1`` of each unsigned 64-bit key.

    Each key jumps forward through the shard counts at which it would have
    moved, and stays at the last one below ``shards``.
    """
    if shards < 1:
        raise ValueError("the number of shards must be at least 1")
    key = keys.astype(np.uint64)
    shard = np.zeros(len(key), dtype=np.int64)
    moving = np.arange(len(key))
    while len(moving):
        k = key[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        key[moving] = k
        step = float(1 << 31) / ((k >> np.uint64(33)).astype(np.float64) + 1.0)
        target = np.floor((shard[moving] + 1) * step)
        going_on = target < shards
        moving = moving[going_on]
        shard[moving] = target[going_on].astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a long key column; the key is best a hash of the row's identity."""

    @F.arrow_udf(T.IntegerType())
    def place(keys: pa.Array) -> pa.Array:
        values = keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        return pa.array(jump_hash(values.view(np.uint64), shards), pa.int32())

    return place(key)


@keeps_columns
def shard_rows(frame: DataFrame, keys: list[str], shards: int) -> DataFrame:
    """Every row of ``frame`` with its ``shard``, its ``slot`` in that shard and
    ``grown_shard``, its shard if there were one more.

    ``keys`` are the columns that identify a row; rows with equal keys, NULLs
    included, share a shard. Slots count from 0 without gaps; repeated rows get
    slots of their own. An empty frame gives an empty result. Columns of
    ``frame`` named ``shard``, ``slot`` or ``grown_shard`` are replaced.

    Slots come from counts per input block, so no task sorts a whole shard.
    """
    kept = [c for c in frame.columns if c not in ("shard", "slot", "grown_shard")]
    key = F.xxhash64(*[F.col(k) for k in keys])
    placed = frame.select(*kept, key.alias("_key")).select(
        *kept,
        shard_of(F.col("_key"), shards).alias("shard"),
        shard_of(F.col("_key"), shards + 1).alias("grown_shard"),
    )
    rows, _ = numbered(placed, "shard", "slot", "shards")
    return rows.select(*kept, "shard", "slot", "grown_shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=<n>`` per shard, so that a reader loads only its own."""
    sharded.write.partitionBy("shard").parquet(path)
