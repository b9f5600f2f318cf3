"""Groups of near-duplicate documents by SimHash fingerprints a few bits apart.

By the generalised pigeonhole principle: let the 64 bits be dealt into parts
with a threshold each, the thresholds plus one adding up to the distance plus
one. Then any two fingerprints within the distance are within the threshold of
at least one part. Bits that vary together share a part, and the thresholds are
those with the least estimated work for the fingerprints at hand. Each
fingerprint is looked up under its part's bits and those within the threshold;
what meets there is verified on all bits.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shared import written
from .column_names import keeps_columns
from .components import components

SEED = 42

# Work of one looked-up row and of one compared pair, in the same unit.
ROW_WORK, PAIR_WORK = 200.0, 1.0

# Fingerprints under one key that a task compares; more are split over tasks.
MAX_MEETING = 100_000


def simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """64-bit SimHash of each text as int64; texts without words and NULL have 0.

    Words are runs of bytes other than ASCII white space, A-Z in lower case;
    each run of ``shingle_words`` words, joined by blanks, votes on every bit
    with its XXH64. A bit is set if more than half the shingles set it.
    """
    digest = xxhash.xxh64_intdigest
    result = np.zeros(len(texts), np.uint64)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split() if text else []
        if not words:
            continue
        joined = b" ".join(words)
        ends = list(itertools.accumulate(len(w) + 1 for w in words))
        starts = [0, *ends]
        last = ends[min(shingle_words, len(words)) - 1 :]
        hashes = np.array([digest(joined[s : e - 1], SEED) for s, e in zip(starts, last)], np.uint64)
        votes = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 4096):
            part = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
            votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        result[row] = np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0]
    return result.view(np.int64)


def simhash_column(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf(T.LongType())
    def made(texts: pa.Array) -> pa.Array:
        return pa.array(simhash(texts, shingle_words))

    return made(text)


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j set, as a 64 x 64 matrix; i = j counts single bits."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((64, 64))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.float32)
            total += bits.T @ bits
        i, j = np.nonzero(total)
        yield pa.record_batch([pa.array(i * 64 + j), pa.array(total[i, j].astype(np.int64))], ["cell", "n"])

    cells = prints.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(64 * 64)
    for r in cells:
        counts[r["cell"]] = r["n"]
    return counts.reshape(64, 64)


def bit_parts(counts: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """The 64 bits dealt into ``parts`` parts of nearly equal size, correlated bits together."""
    share = np.diag(counts) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs((counts / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread))
    left, result = list(range(64)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        chosen = [left.pop(0)]
        while len(chosen) < size:
            nearest = max(left, key=lambda b: related[b, chosen].mean())
            left.remove(nearest)
            chosen.append(nearest)
        result.append(chosen)
    return result


def choose_parts(counts: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts with their thresholds, of the least estimated work; unused parts are left out.

    For each number of parts, a dynamic program over the parts shares out the
    sum of thresholds. A part's work is its looked-up keys and the pairs that
    share one, were the bits of two fingerprints independent.
    """
    share = np.diag(counts) / max(rows, 1)
    agree = share**2 + (1 - share) ** 2
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for number in range(2, distance + 2):
        table: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for part in bit_parts(counts, rows, number):
            apart = np.array([1.0])  # chance of 0, 1, ... differing bits in this part
            for bit in part:
                apart = np.convolve(apart, [agree[bit], 1 - agree[bit]])
            options = [(0, 0.0)]  # (threshold + 1, work)
            for t in range(distance + 1):
                keys = sum(math.comb(len(part), d) for d in range(t + 1))
                within = apart[: t + 1].sum() if t == 0 else min(1.0, keys * keys * apart[0])
                options.append((t + 1, rows * keys * ROW_WORK + rows * rows / 2 * within * PAIR_WORK))
            grown: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (work, chosen) in table.items():
                for more, extra in options:
                    total = min(used + more, distance + 1)
                    if work + extra < grown.get(total, (math.inf,))[0]:
                        grown[total] = (work + extra, [*chosen, (part, more - 1)] if more else chosen)
            table = grown
        best = min(best, table[distance + 1], key=lambda x: x[0])
    return best[1]


def lookup_keys(prints: np.ndarray, parts: list[tuple[list[int], int]]) -> Iterator[np.ndarray]:
    """Arrays of keys of the fingerprints: each part's bits, with every change within its threshold."""
    x = prints.view(np.uint64)
    for number, (bits, threshold) in enumerate(parts):
        own = np.full(len(x), number << 58, np.uint64)
        for place, bit in enumerate(bits):
            own |= ((x >> np.uint64(bit)) & np.uint64(1)) << np.uint64(place)
        for changes in range(threshold + 1):
            for places in itertools.combinations(range(len(bits)), changes):
                yield (own ^ np.uint64(sum(1 << p for p in places))).view(np.int64)


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Least reachable index of each of ``n`` nodes over links a - b."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _large_group(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a group: each fingerprint is compared until it is reached, then not again."""
    rest = np.arange(1, len(prints))
    seen, a, b = [0], [], []
    while len(rest):
        here = seen.pop() if seen else None
        if here is None:
            here, rest = rest[0], rest[1:]
        near = np.bitwise_count(prints[rest] ^ prints[here]) <= distance
        found = rest[near]
        a.append(np.full(len(found), here))
        b.append(found)
        seen.extend(found.tolist())
        rest = rest[~near]
    return np.concatenate([*a, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*b, np.zeros(0, np.int64)]).astype(np.int64)


def linked(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect fingerprints within ``distance`` under equal keys; ``keys`` are sorted.

    A group of n linked fingerprints gives n - 1 links, not a link for each pair.
    """
    prints = prints.view(np.uint64)
    edges = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]])
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    end_of = np.repeat(ends, ends - starts)
    for s, e in zip(starts[ends - starts > 256].tolist(), ends[ends - starts > 256].tolist()):
        x, y = _large_group(prints[s:e], distance)
        a.append(x + s)
        b.append(y + s)
        end_of[s:e] = 0
    at, step = np.arange(len(keys)), 0
    while len(at):
        step += 1
        at = at[at + step < end_of[at]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        a.append(near)
        b.append(near + step)
    root = _roots(np.concatenate(a), np.concatenate(b), len(keys))
    tied = np.flatnonzero(root != np.arange(len(keys)))
    return prints[tied].view(np.int64), prints[root[tied]].view(np.int64)


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints within ``distance`` bits."""
    counts = bit_counts(prints)
    rows = prints.count()
    parts = choose_parts(counts, rows, distance)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0)
            for keys in lookup_keys(own.to_numpy(zero_copy_only=False), parts):
                yield pa.record_batch([pa.array(keys), own], ["key", "print"])

    keyed = prints.mapInArrow(looked_up, "key long, print long").withColumn("cell", F.lit(0).cast("long"))
    crowded = written(keyed.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > MAX_MEETING), "crowded")
    if not crowded.isEmpty():
        # A crowded key is cut into slices, and every two slices meet in a cell of their own.
        slices = F.ceil(F.col("n") / MAX_MEETING)
        own = F.pmod(F.xxhash64("print"), slices)
        each = keyed.drop("cell").join(crowded, "key", "left").withColumn("_own", F.coalesce(own, F.lit(0)))
        each = each.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(slices, F.lit(1)) - 1)))
        cell = F.least("_own", "_other") * (1 << 31) + F.greatest("_own", "_other")
        keyed = each.select("key", "print", cell.alias("cell"))

    slots = rows * sum(math.comb(len(bits), d) for bits, t in parts for d in range(t + 1)) // MAX_MEETING + 1

    def met(table: pa.Table) -> pa.Table:
        key, cell = table["key"].to_numpy(), table["cell"].to_numpy()
        order = np.lexsort((cell, key))
        key, cell = key[order], cell[order]
        group = np.cumsum(np.concatenate([[0], (np.diff(key) != 0) | (np.diff(cell) != 0)]))
        a, b = linked(group, table["print"].to_numpy()[order], distance)
        return pa.table({"a": a, "b": b})

    slot = F.pmod(F.xxhash64("key", "cell"), F.lit(slots))
    return keyed.withColumn("slot", slot).groupBy("slot").applyInArrow(met, "a long, b long")


def _grouped(rows: DataFrame, key: str, distance: int) -> DataFrame:
    """(_print, _root, _first) of every fingerprint in ``rows``; _first is the least (key, _row) of its group."""
    prints = written(
        rows.groupBy("_print").agg(F.min(F.struct(F.col(key).isNull(), F.col(key), "_row")).alias("_first")), "prints"
    )
    roots = components(close_links(prints.select(F.col("_print").alias("print")), distance))
    placed = prints.join(roots.withColumnRenamed("node", "_print"), "_print", "left")
    placed = placed.select("_print", F.coalesce("root", "_print").alias("_root"), "_first")
    least = placed.groupBy("_root").agg(F.min("_first").alias("_first"))
    return placed.select("_print", "_root").join(least, "_root")


def simhash_groups(documents: DataFrame, key: str, text: str, shingle_words: int, distance: int) -> DataFrame:
    """(key, fingerprint, component_id) of every document.

    ``fingerprint`` is the SimHash in 16 hexadecimal digits. Documents whose
    fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest key that links lead to, the document's own
    included; NULL only if no document of the group has a key. NULL, empty and
    blank texts have fingerprint zero and are linked like any other. Repeated
    rows stay. Equal fingerprints are first reduced to one row, so a group of
    copies costs no more than a single document.
    """
    rows = written(
        documents.select(
            key, simhash_column(F.col(text), shingle_words).alias("_print"), F.lit(0).alias("_row")
        ),
        "simhash",
    )
    digits = F.lower(F.lpad(F.hex("_print"), 16, "0"))
    return rows.join(_grouped(rows, key, distance), "_print").select(
        key, digits.alias("fingerprint"), F.col(f"_first.{key}").alias("component_id")
    )


@keeps_columns
def keep_one_per_group(documents: DataFrame, key: str, text: str, shingle_words: int, distance: int) -> DataFrame:
    """``documents`` with one row of each group of ``simhash_groups``: that of the smallest key.

    Of repeated rows with that key one stays. Columns and kept rows are as they came.
    """
    rows = written(
        documents.withColumns(
            {"_print": simhash_column(F.col(text), shingle_words), "_row": F.monotonically_increasing_id()}
        ),
        "simhash",
    )
    kept = _grouped(rows, key, distance).select(F.col("_first._row").alias("_row")).distinct()
    return rows.join(kept, "_row", "left_semi").select(*documents.columns)
