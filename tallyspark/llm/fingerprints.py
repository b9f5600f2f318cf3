"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once: the top bits of the hash choose a bin, and the
smallest hash of a bin is kept. A bin that got no shingle takes the value of
another bin, tried in an order that is the same for all documents, so equal
shares of shingles still show as equal bins. Of each bin the lowest bits are
stored; chance matches of so few bits are taken off the measured likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shingles import mixed, shingle_hashes, text_parts, word_hashes

SHINGLE_WORDS = 5
BINS = 256
BITS = 4  # stored per bin

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _bins(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Smallest hash per row and bin, with empty bins filled from others; rows without shingles stay empty."""
    rows = len(ends) - 1
    least = np.full((rows, BINS), _EMPTY)
    row = np.repeat(np.arange(rows), np.diff(ends))
    np.minimum.at(least.reshape(-1), row * BINS + (shingles >> np.uint64(56)).astype(np.int64), shingles)
    own = least.copy()
    some = np.diff(ends) > 0
    at, bins = np.nonzero((own == _EMPTY) & some[:, None])
    attempt = 0
    while len(at):
        attempt += 1
        other = mixed(bins.astype(np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)
        value = own[at, other.astype(np.int64)]
        found = value != _EMPTY
        least[at[found], bins[found]] = value[found]
        at, bins = at[~found], bins[~found]
    return least


def fingerprints(texts: pa.Array) -> list[str]:
    """Hex fingerprint of each text; the empty string for texts without words."""
    result: list[str] = []
    for _, _, data, offsets in text_parts(texts):
        words, word_ends, _, _ = word_hashes(data, offsets)
        shingles, ends, _ = shingle_hashes(words, word_ends, SHINGLE_WORDS)
        low = (_bins(shingles, ends) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        packed = (low[:, 0::2] << 4) | low[:, 1::2]
        result += [p.tobytes().hex() if n else "" for p, n in zip(packed, np.diff(ends))]
    return result


def likenesses(left: list[str | None], right: list[str | None]) -> np.ndarray:
    """Estimated share of common shingles of pairs of fingerprints, 0 to 1.

    Two empty fingerprints are alike, an empty and another one are not; NaN where one is None.
    """
    chance = 2.0**-BITS
    result = np.empty(len(left))
    for i, (a, b) in enumerate(zip(left, right)):
        if a is None or b is None:
            result[i] = np.nan
        elif a == b:
            result[i] = 1.0
        elif not a or not b:
            result[i] = 0.0
        else:
            same = np.count_nonzero(np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8)) / BINS
            result[i] = max(0.0, (same - chance) / (1 - chance))
    return result


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; equal texts have equal ones, NULL counts as empty."""

    @F.arrow_udf(T.StringType())
    def made(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts), pa.string())

    return made(text)


def likeness(left: Column, right: Column) -> Column:
    """Likeness of two fingerprint columns, NULL where one is NULL."""

    @F.arrow_udf(T.DoubleType())
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(likenesses(a.to_pylist(), b.to_pylist()), from_pandas=True)

    return compared(left, right)


def replace_end(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the beginning of ``following``."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


BLOCK_BYTES = 16 << 20  # text per block of documents in order


def compare_in_order(documents: DataFrame, key: str, text: str) -> DataFrame:
    """How far fingerprints tell a changed copy from another document.

    For each document: its length ``n_chars``, the ``fingerprint``, that of the
    text whose last quarter is replaced by the beginning of the next document
    (``edited_fingerprint``, ``edited_sha256``), and the likeness to both
    (``near_edited``, ``near_next``). Documents follow each other by the long
    column ``key``, NULLs first, rows with equal keys by text; after the last
    one comes the first. NULL texts count as empty.

    Documents are shuffled once, into blocks of neighbouring keys. Each block
    also gets the first document of the next one, so that no order of the
    whole table is needed.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.coalesce(F.col(key), F.lit(-(1 << 63))).alias("_order"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    shares = [i / blocks for i in range(1, blocks)]
    cuts = rows.agg(F.percentile_approx("_order", shares or [0.5], 10 * max(blocks, 1000)).alias("c")).first()["c"] or []
    sent = spark.sparkContext.broadcast(np.unique(np.array(cuts if shares else [], np.int64)))

    @F.arrow_udf(T.LongType())
    def block_of(order: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(sent.value, order.to_numpy(zero_copy_only=False), "left"))

    rows = rows.withColumn("_block", block_of("_order"))
    firsts = sorted(map(tuple, rows.groupBy("_block").agg(F.min("_order")).collect()))  # a row per block
    follows = [(firsts[i - 1][0], order) for i, (_, order) in enumerate(firsts)]
    heads = (
        rows.drop("_block")
        .join(F.broadcast(spark.createDataFrame(follows, "_block long, _order long")), "_order")
        .groupBy("_block", "_order")
        .agg(F.first("key").alias("key"), F.min("text").alias("text"))
        .withColumn("_head", F.lit(True))
    )
    ordered = (
        rows.withColumn("_head", F.lit(False))
        .unionByName(heads)
        .repartition(max(blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))), "_block")
        .sortWithinPartitions("_block", "_head", "_order", "text")
        .select("key", "text", "_head")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: pa.RecordBatch | None = None
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                if last is not None:
                    batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
                last = batch.slice(batch.num_rows - 1)
                if batch.num_rows > 1:
                    yield compared(batch)

    def compared(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1).to_pylist()
        own = fingerprints(batch.column(1))
        edited = [replace_end(a, b) for a, b in zip(texts, texts[1:])]
        changed = fingerprints(pa.array(edited, pa.string()))
        columns = {
            key: batch.column(0).slice(0, len(edited)),
            "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            "fingerprint": pa.array(own[:-1]),
            "edited_fingerprint": pa.array(changed),
            "near_edited": pa.array(likenesses(own[:-1], changed)),
            "near_next": pa.array(likenesses(own[:-1], own[1:])),
        }
        documents_only = pyarrow.compute.invert(batch.column(2).slice(0, len(edited)))
        return pa.RecordBatch.from_pydict(columns).filter(documents_only)

    return ordered.mapInArrow(
        compare,
        f"`{key}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )
