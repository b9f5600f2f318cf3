"""Verdicts on page URLs from a list of hosts and path beginnings.

A page fits an entry if its host is the entry's host or a subdomain of it and
its path starts with the entry's path. Every entry that could fit a page is a
key ``host suffix + path beginning``; a blocked Bloom filter of the listed
entries lets few other keys pass, and an exact hash join with the list removes
those. Pages without a possible hit never enter the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .column_names import keeps_columns

# Largest Bloom filter sent to the executors. A longer list makes more keys
# pass by chance, which the exact join removes.
MAX_FILTER_BYTES = 64 << 20
BITS_PER_ENTRY = 16
BLOCK_WORDS = 8  # one 512-bit block is one cache line
PROBES = 6


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    in lower case; empty for NULL and for text without ``://``."""
    host = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bit_places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Word and bit mask of each probe of each hash; all probes of a hash lie in one block."""
    block = (hashes >> np.uint64(32)) % np.uint64(blocks)
    steps = np.arange(PROBES, dtype=np.uint64)
    bits = (hashes[:, None] + steps * ((hashes >> np.uint64(17)) | np.uint64(1))[:, None]) % np.uint64(512)
    return (block[:, None] * np.uint64(BLOCK_WORDS) + (bits >> np.uint64(6))).astype(np.int64), np.uint64(1) << (bits & np.uint64(63))


def _hashes(keys: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64, len(keys))


def bloom_words(keys: DataFrame, entries: int) -> np.ndarray:
    """Blocked Bloom filter of the one string column of ``keys``.

    Tasks set their own bits and send only the words they touched; the driver
    joins them into the filter, whose size is bounded by ``MAX_FILTER_BYTES``.
    """
    size = min(max(1, entries) * BITS_PER_ENTRY // 8, MAX_FILTER_BYTES)
    blocks = max(1, size // (8 * BLOCK_WORDS))

    def touched(batches):
        found: dict[int, int] = {}
        for batch in batches:
            words, masks = _bit_places(_hashes(batch.column(0).to_pylist()), blocks)
            for w, m in zip(words.ravel().tolist(), masks.ravel().tolist()):
                found[w] = found.get(w, 0) | m
        words = np.fromiter(found, np.int64, len(found))
        bits = np.fromiter(found.values(), np.uint64, len(found)).view(np.int64)
        yield pa.record_batch([pa.array(words), pa.array(bits)], ["word", "bits"])

    merged = keys.mapInArrow(touched, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    got = merged.toArrow()
    words = np.zeros(blocks * BLOCK_WORDS, np.uint64)
    words[got["word"].to_numpy()] = got["bits"].to_numpy().view(np.uint64)
    return words


@keeps_columns
def judge_urls(pages: DataFrame, url: str, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``listed`` has string columns ``host``, ``path`` and ``verdict``. ``rule`` is
    the fitting entry as ``host + path``, the longest one if several fit (ties:
    the last in text order), else NULL; ``verdict`` is that entry's, else
    ``otherwise``. Entries with a NULL are left out, and of repeated entries
    the smallest verdict counts. NULL and empty URLs have an empty host and
    path and fit no entry. Repeated pages are judged one by one. Columns of
    ``pages`` with the names of the result's own columns are replaced.
    """
    entries = (
        listed.dropna(subset=["host", "path", "verdict"])
        .groupBy("host", "path")
        .agg(F.min("verdict").alias("_verdict"))
        .select(F.concat("host", "path").alias("_rule"), F.length("path").alias("_cut"), "_verdict", "host")
    )
    sizes = entries.groupBy("_cut").agg(F.count("*").alias("n")).collect()  # one row per length of a path
    cuts = sorted(r["_cut"] for r in sizes)
    sc = pages.sparkSession.sparkContext
    keys = entries.select(F.concat_ws("\n", F.col("_cut").cast("string"), "_rule"))
    sent = sc.broadcast(bloom_words(keys, sum(r["n"] for r in sizes)))

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def possible(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        words = sent.value
        tried: list[str] = []
        ends = np.zeros(len(hosts) + 1, np.int64)
        for i, (host, path) in enumerate(zip(hosts.to_pylist(), paths.to_pylist())):
            labels = host.split(".") if host else []
            for k in range(len(labels)):
                suffix = ".".join(labels[k:])
                tried += [f"{cut}\n{suffix}{path[:cut]}" for cut in cuts if cut <= len(path)]
            ends[i + 1] = len(tried)
        if not tried:
            return pa.array([[]] * len(hosts), pa.list_(pa.string()))
        where, masks = _bit_places(_hashes(tried), len(words) // BLOCK_WORDS)
        passed = ((words[where] & masks) == masks).all(axis=1)
        kept = np.flatnonzero(passed)
        offsets = np.searchsorted(kept, ends).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array([tried[k] for k in kept], pa.string()))

    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    told = pages.select(*own, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    told = told.withColumn("_keys", possible("host", "path")).withColumn("_row", F.monotonically_increasing_id())
    hits = told.select("*", F.explode_outer("_keys").alias("_key")).drop("_keys")
    exact = entries.select(F.concat_ws("\n", F.col("_cut").cast("string"), "_rule").alias("_key"), "_rule", "_verdict")
    found = F.max(F.struct(F.length("_rule"), F.col("_rule"), F.col("_verdict"))).alias("_best")
    rest = [F.first(F.col(c)).alias(c) for c in (*own, "host", "path")]
    sure = hits.filter(F.col("_key").isNull()).select(*own, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    joined = (
        hits.filter(F.col("_key").isNotNull())
        .join(exact, "_key", "left")
        .groupBy("_row")
        .agg(*rest, found)
        .select(*own, "host", "path", F.col("_best._rule").alias("rule"), F.coalesce(F.col("_best._verdict"), F.lit(otherwise)).alias("verdict"))
    )
    return sure.unionByName(joined)
