"""Benchmark items that occur in documents, whole or slightly changed.

Every window of a document as long as an item gets a SimHash of its shingles. A
multi-index over four blocks of the items' fingerprints finds all items within
the radius: two fingerprints at most ``RADIUS`` bits apart differ in at most a
quarter of that in one block, and each item is filed under all block values that
near. Items found are verified by the exact similarity of the shingles, each
weighted by how often it occurs.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shared import written
from .column_names import keeps_columns
from .shingles import shingle_hashes, text_parts, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Texts of a similarity of 0.8 differ in 9.7 of 64 bits on average, and in more
# than 19 about once in a thousand times.
RADIUS = 19
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS

MAX_ITEMS = 1000  # items in one index, of about 50 MB; more are searched for in turn

_NEAR = np.array(
    [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in itertools.combinations(range(BLOCK_BITS), n)],
    np.uint64,
)


def _sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the shingles' votes for each bit, from zero."""
    bits = np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def _prints(votes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.packbits(2 * votes > sizes[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


class ItemIndex:
    """Items of one shingle length with the multi-index of their fingerprints."""

    def __init__(self, items: list[tuple[int, np.ndarray]], shingle_words: int):
        self.shingle_words = shingle_words
        self.ids = np.array([i for i, _ in items], np.int64)
        self.counts = [Counter(h.tolist()) for _, h in items]
        self.sizes = np.array([len(h) for _, h in items])
        self.shingles = np.unique(np.concatenate([h for _, h in items]))
        self.prints = np.array([_prints(_sums(h)[-1:], np.array([len(h)]))[0] for _, h in items], np.uint64)
        self.maybe = np.zeros(1 << 20, bool)  # by the top bits of a shingle
        self.maybe[(self.shingles >> np.uint64(44)).astype(np.int64)] = True
        self.tables = []
        for block in range(BLOCKS):
            own = (self.prints >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)
            values = (own[:, None] ^ _NEAR).astype(np.int64).ravel()
            order = np.argsort(values, kind="stable")
            starts = np.searchsorted(values[order], np.arange((1 << BLOCK_BITS) + 1))
            self.tables.append((starts, np.repeat(np.arange(len(items), dtype=np.int32), len(_NEAR))[order]))

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) of all fingerprints at most ``RADIUS`` bits apart."""
        pairs = []
        for block, (starts, items) in enumerate(self.tables):
            value = ((prints >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)
            n = starts[value + 1] - starts[value]
            window = np.repeat(np.arange(len(prints)), n)
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[value], n)
            pairs.append(window * len(self.ids) + items[place])
        both = np.unique(np.concatenate(pairs))
        window, item = both // len(self.ids), both % len(self.ids)
        near = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        return window[near], item[near]

    def search(self, hashes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """(row, item, first shingle, shingles, similarity) of the best window of each item in each row."""
        hit = self.maybe[(hashes >> np.uint64(44)).astype(np.int64)]
        at = np.flatnonzero(hit)
        found = np.minimum(np.searchsorted(self.shingles, hashes[at]), len(self.shingles) - 1)
        hit[at] = self.shingles[found] == hashes[at]
        at = np.flatnonzero(hit)
        for row in np.unique(np.searchsorted(ends, at, "right") - 1).tolist():
            yield from ((row, *x) for x in self._search_row(hashes[ends[row] : ends[row + 1]], hit[ends[row] : ends[row + 1]]))

    def _search_row(self, hashes: np.ndarray, hit: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        hits = np.concatenate([[0], np.cumsum(hit)])
        starts, sizes = [], []
        for size in np.unique(self.sizes).tolist():
            width = min(size, len(hashes))
            # A window this similar shares four fifths of its shingles; others need no fingerprint.
            near = np.flatnonzero(hits[width:] - hits[: len(hits) - width] >= SIMILARITY * size)
            starts.append(near)
            sizes.append(np.full(len(near), size))
        start, size = np.concatenate(starts), np.concatenate(sizes)
        if not len(start):
            return
        width = np.minimum(size, len(hashes))
        low, high = start.min(), (start + width).max()
        sums = _sums(hashes[low:high])
        best: dict[int, tuple[float, int, int]] = {}
        for part in range(0, len(start), 4096):
            s, w, n = start[part : part + 4096], width[part : part + 4096], size[part : part + 4096]
            window, item = self.within_radius(_prints(sums[s + w - low] - sums[s - low], w))
            fits = self.sizes[item] == n[window]
            for k, i in zip(window[fits].tolist(), item[fits].tolist()):
                own, other = Counter(hashes[s[k] : s[k] + w[k]].tolist()), self.counts[i]
                shared = (own & other).total()
                similarity = shared / (w[k] + self.sizes[i] - shared)
                if similarity >= SIMILARITY and (i not in best or similarity > best[i][0]):
                    best[i] = (float(similarity), int(s[k]), int(w[k]))
        for i, (similarity, first, n) in best.items():
            yield int(self.ids[i]), first, n, similarity


def _indexes(items: list[tuple[int, str]]) -> list[ItemIndex]:
    by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i, text in items:
        for _, _, data, offsets in text_parts(pa.array([text], pa.string())):
            words, ends, _, _ = word_hashes(data, offsets)
            if len(words):
                length = min(SHINGLE_WORDS, len(words))
                by_length.setdefault(length, []).append((i, shingle_hashes(words, ends, length)[0]))
    return [ItemIndex(found, length) for length, found in sorted(by_length.items())]


def find_benchmark_items(documents: DataFrame, key: str, text: str, benchmark: DataFrame, item: str, item_text: str) -> DataFrame:
    """(key, item_id, first_word, words, similarity) of every item found in a document.

    One row per document and item, for the most similar window (ties: the first),
    which starts after ``first_word`` words and has ``words`` words. Items of fewer
    than five words are found as the exact sequence. Items and documents that are
    NULL or have no words match nothing; repeated documents and items are each
    reported. ``item`` is a long column. An empty benchmark gives an empty result.
    """
    spark = documents.sparkSession
    kind = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, item_id long, first_word long, words long, similarity double"
    known = benchmark.filter(F.col(item).isNotNull() & (F.length(item_text) > 0)).select(item, item_text)
    slices = -(-known.count() // MAX_ITEMS)
    results = []
    for part in range(slices):
        own = known.filter(F.pmod(F.xxhash64(item, item_text), F.lit(slices)) == part)
        sent = spark.sparkContext.broadcast(_indexes([tuple(r) for r in own.collect()]))  # about MAX_ITEMS rows

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for first_row, _, data, offsets in text_parts(batch.column(1)):
                    words, ends, _, _ = word_hashes(data, offsets)
                    for index in sent.value:
                        hashes, shingle_ends, _ = shingle_hashes(words, ends, index.shingle_words)
                        for row, i, first, n, similarity in index.search(hashes, shingle_ends):
                            rows.append((first_row + row, i, first, n + index.shingle_words - 1, similarity))
                found = list(zip(*rows)) if rows else [[], [], [], [], []]
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(found[0], pa.int64())), *(pa.array(c, pa.int64()) for c in found[1:4]), pa.array(found[4], pa.float64())],
                    [key, "item_id", "first_word", "words", "similarity"],
                )

        results.append(documents.select(key, text).mapInArrow(search, schema))
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], schema)


@keeps_columns
def drop_contaminated(documents: DataFrame, text: str, benchmark: DataFrame, item: str, item_text: str) -> DataFrame:
    """``documents`` without the rows that hold a benchmark item; each row is judged by its own text."""
    rows = written(documents.withColumn("_row", F.monotonically_increasing_id()), "documents")
    found = find_benchmark_items(rows, "_row", text, benchmark, item, item_text).select("_row").distinct()
    return rows.join(found, "_row", "left_anti").select(*documents.columns)
