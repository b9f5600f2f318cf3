"""Hard negatives: rows of other labels that score close below an anchor's positives.

Anchors meet all rows in blocks of a matrix product. Each task passes on only the
pairs that can still be among an anchor's nearest; these are shuffled by anchor and
sorted by descending score, so that one pass over them opens a window at each
positive and gives the negatives that fall into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shared import written

# Anchors that are compared with all rows at once; bounds what is broadcast and each task's state.
ANCHORS_AT_ONCE = 50_000
# Sides of a block of the matrix product.
BLOCK = 1024
# Scores beyond this are held at it.
MOST = 1 << 62


class Nearest:
    """The ``k`` best distinct (score, id) of each slot: higher scores first, then smaller ids."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.floor = np.full(slots, -MOST)  # a score below can't be among the best any more
        self.held: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        self.fresh = 0

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self.held.append((slots, scores.astype(np.int64), ids))
        self.fresh += len(slots)
        if self.fresh > self.k * max(4 * BLOCK, len(self.floor)):
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(slot, score, id) of all slots, by slot and rank."""
        slots, scores, ids = (np.concatenate(c) for c in zip(*self.held))
        order = np.lexsort((ids, -scores, slots))
        slots, scores, ids = slots[order], scores[order], ids[order]
        new = np.ones(len(slots), bool)
        new[1:] = (slots[1:] != slots[:-1]) | (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1])
        slots, scores, ids = slots[new], scores[new], ids[new]
        place = np.arange(len(slots)) - np.searchsorted(slots, slots)
        kth = place == self.k - 1
        self.floor[slots[kth]] = scores[kth]
        keep = place < self.k
        self.held, self.fresh = [(slots[keep], scores[keep], ids[keep])], 0
        return self.held[0]


def matrix(vectors: pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    """Scaled components rounded down, a row per vector; shorter vectors end in zeros, longer ones are cut."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    width = int(lengths.max(initial=0)) if width is None else width
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows = np.zeros((len(lengths), width))
    rows[np.repeat(np.arange(len(lengths)), lengths)[place < width], place[place < width]] = values[place < width]
    return rows


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all of ``b``."""
    norm = np.sqrt((a * a).sum(1).max(initial=0) * (b * b).sum(1).max(initial=0))
    # No partial sum exceeds the product of the norms, and floats hold whole numbers up to there exactly.
    for kind, bits in ((np.float32, 23), (np.float64, 52)):
        if norm < 1 << bits:
            return a.astype(kind) @ b.T.astype(kind)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b.T), -MOST, MOST).astype(np.int64) if a.size and b.size else np.zeros((len(a), len(b)), np.int64)


def percent(score: np.ndarray, rate: int, up: bool) -> np.ndarray:
    """``rate`` percent of whole scores, rounded up or down; exact for any score."""
    whole, rest = score // 100, score % 100
    return rate * whole + (-(-rate * rest // 100) if up else rate * rest // 100)


def windows(ranked: Iterator[pa.RecordBatch], ids: np.ndarray, negatives: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """One pass over pairs in order of (anchor, descending score, positives first, id).

    Anchors are places in ``ids``. A positive opens a window of scores for the rows
    after it; a window has its negatives once ``negatives`` rows fell into it. Only
    one anchor's open windows are held.
    """
    anchor, opened, before = None, [], None
    for batch in ranked:
        found = []
        for pair in zip(*(c.to_pylist() for c in batch.columns)):
            place, score, negative, own = pair
            if pair == before:  # a pair in several windows, or a repeated row
                continue
            before = pair
            if place != anchor:
                anchor, opened = place, []
            if not negative:
                opened.append([own, score, 0])
                continue
            for window in opened:
                positive, top, n = window
                if n < negatives and low * top <= 100 * score <= high * top:
                    window[2] += 1
                    found.append((int(ids[place]), positive, n + 1, own, top, score))
        columns = list(zip(*found)) if found else [[]] * 6
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def mine_hard_negatives(
    vectors: DataFrame, key: str, vector: str, label: str, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Rows where ``anchors`` is true are compared with all others by the inner product
    of their components times ``scale``, rounded down. An anchor's positives are its
    ``positives`` best rows of the same label; for each of them the ``negatives`` best
    rows of other labels are given whose score is ``low`` to ``high`` percent of the
    positive's. Ties go to the smaller key, a long.

    Rows with a NULL key, label, vector or component, or a component that isn't
    finite, take no part. Missing components of a shorter vector count as zero, and
    those beyond the longest anchor's as nothing. Repeated rows count once, and rows
    aren't compared with others of their key. Anchors without positives, and tables
    without anchors, give no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x.cast("double")))
    rows = (
        vectors.withColumn(label, F.col(label).cast("long"))
        .filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
        .select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    )
    chosen = written(rows.filter("anchor").select("id", "label", "vector").distinct().withColumn("row", F.monotonically_increasing_id()), "anchors")
    parts = max(1, -(-chosen.count() // ANCHORS_AT_ONCE))
    mined = None
    for part in range(parts):
        own = chosen.filter(F.pmod(F.xxhash64("row"), F.lit(parts)) == part).orderBy("id", "row").toArrow()
        found = _mine(rows, own, positives, negatives, low, high, scale)
        mined = found if mined is None else mined.unionByName(found)
    return mined


def _mine(rows: DataFrame, own: pa.Table, positives: int, negatives: int, low: int, high: int, scale: int) -> DataFrame:
    """Hard negatives of some anchors, which every task gets."""
    context = rows.sparkSession.sparkContext
    ids, labels = (own.column(c).to_numpy() for c in ("id", "label"))
    sent = context.broadcast((ids, labels, matrix(own.column("vector").combine_chunks(), scale)))

    def blocks(batches: Iterator[pa.RecordBatch], alike: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(anchors, rows' ids, scores) of anchors and rows of the same or of any label."""
        ids, labels, points = sent.value
        for batch in batches:
            row_ids, row_labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            row_points = matrix(batch.column(2), scale, points.shape[1])
            for wanted in np.unique(row_labels):
                its_rows = np.flatnonzero(row_labels == wanted)
                its_anchors = np.flatnonzero((labels == wanted) == alike)
                for i in range(0, len(its_anchors), BLOCK):
                    for j in range(0, len(its_rows), BLOCK):
                        a, r = its_anchors[i : i + BLOCK], its_rows[j : j + BLOCK]
                        yield a, row_ids[r], scores(points[a], row_points[r])

    def best_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = sent.value[0]
        best = Nearest(len(ids), positives)
        for a, r, s in blocks(batches, True):
            at, of = np.nonzero((s >= best.floor[a].astype(s.dtype)[:, None]) & (ids[a][:, None] != r))
            best.add(a[at], s[at, of], r[of])
        places, found, partners = best.best()
        yield pa.record_batch([pa.array(places.astype(np.int32)), pa.array(found), pa.array(partners)], ["place", "score", "id"])

    best_first = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    near = rows.select("id", "label", "vector").mapInArrow(best_positives, "place int, score long, id long")
    # A few rows per anchor of this part.
    nearest = near.distinct().withColumn("n", F.row_number().over(best_first)).filter(F.col("n") <= positives).select("place", "score", "id")
    opened = nearest.toArrow()
    by_place = np.argsort(opened.column("place").to_numpy(), kind="stable")
    place, score = (opened.column(c).to_numpy()[by_place] for c in ("place", "score"))
    # Scores between which each window's negatives lie; no score is in a window that doesn't exist.
    bounds = np.tile(np.array([[MOST], [-MOST]]), (positives, 1, len(ids)))
    nth = np.arange(len(place)) - np.searchsorted(place, place)
    bounds[nth, 0, place], bounds[nth, 1, place] = percent(score, low, True), percent(score, high, False)
    limits = context.broadcast(bounds)

    def near_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(sent.value[0])
        best = Nearest(size * positives, negatives)
        for a, r, s in blocks(batches, False):
            for n, (least, most) in enumerate(limits.value):
                from_ = np.maximum(least[a], best.floor[n * size + a]).astype(s.dtype)[:, None]
                at, of = np.nonzero((s >= from_) & (s <= most[a].astype(s.dtype)[:, None]))
                best.add(n * size + a[at], s[at, of], r[of])
        slots, found, partners = best.best()
        places = (slots % max(size, 1)).astype(np.int32)
        yield from pa.table([places, found, partners], ["place", "score", "id"]).to_batches(max_chunksize=10_000)

    far = rows.select("id", "label", "vector").mapInArrow(near_negatives, "place int, score long, id long")
    pairs = rows.sparkSession.createDataFrame(opened).withColumn("negative", F.lit(False)).unionByName(far.withColumn("negative", F.lit(True)))
    ranked = pairs.select("place", "score", "negative", "id").repartition("place").sortWithinPartitions("place", F.desc("score"), "negative", "id")
    return ranked.mapInArrow(
        lambda batches: windows(batches, sent.value[0], negatives, low, high),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )
