"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over word beginnings that toxic examples have far more
often than others; how often a beginning occurs counts in steps. The examples
lie in an inverted index in blocks. A text's products with the largest weights
of each block bound its similarity to all examples there, so blocks are read
from the most promising on, until no other can hold one of the nearest. The
nearest examples vote by their cosine, and come with the score as evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .column_names import keeps_columns

# Labelled rows that are learned from, of each label: those of the smallest
# hashes of their keys. Both bound the index that every task holds.
MAX_TOXIC, MAX_OTHER = 4000, 8000
MAX_FEATURES = 4000

LENGTHS = range(4, 9)  # characters of a word beginning
STEPS = (1, 2, 4, 8)  # occurrences at which a further feature sets in
BLOCK = 64
NEAREST = 15

_WORD = re.compile(r"\w+")


def beginnings(text: str | None, known: set[str] | None = None) -> Counter[str]:
    """How often each word beginning occurs in a text, of all or of ``known`` ones."""
    words = Counter(_WORD.findall((text or "").lower()))
    found: Counter[str] = Counter()
    for word, n in words.items():
        for size in LENGTHS:
            if len(word) < size:
                break
            start = word[:size]
            if known is None or start in known:
                found[start] += n
    return found


def telling_beginnings(examples: DataFrame, text: str, toxic: str) -> list[str]:
    """Word beginnings that set toxic examples apart, most significant first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
        for batch in batches:
            for t, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[label].update(beginnings(t).keys())
        names = list(seen[True])  # others can't be signs of toxicity
        yield pa.record_batch(
            [pa.array(names, pa.string()), *(pa.array([seen[k][n] for n in names], pa.int64()) for k in (True, False))],
            ["name", "toxic", "other"],
        )
        rest = [n for n in seen[False] if n not in seen[True]]
        yield pa.record_batch(
            [pa.array(rest, pa.string()), pa.array([0] * len(rest), pa.int64()), pa.array([seen[False][n] for n in rest], pa.int64())],
            ["name", "toxic", "other"],
        )

    sizes = {r[0]: r[1] for r in examples.groupBy(toxic).count().collect()}
    a, b = sizes.get(True, 0), sizes.get(False, 0)
    if not a:
        return []
    counts = (
        examples.select(text, toxic)
        .mapInArrow(counted, "name string, toxic long, other long")
        .groupBy("name")
        .agg(F.sum("toxic").alias("x"), F.sum("other").alias("y"))
    )
    both = F.col("x") + F.col("y")
    gap = F.col("x") / a - F.col("y") / max(b, 1)
    share = both / (a + b)
    chi2 = gap * gap / (share * (1 - share + 1e-9) * (1 / a + 1 / max(b, 1)))
    # The level allows for the hundreds of thousands of beginnings that are tried.
    telling = counts.filter((F.col("x") / a > 5 * F.col("y") / max(b, 1)) & (F.col("x") >= 3) & (chi2 > 25))
    return [r["name"] for r in telling.orderBy(chi2.desc(), "name").limit(MAX_FEATURES).collect()]


class ExampleIndex:
    """Labelled examples by feature, in blocks with their largest weights."""

    def __init__(self, names: list[str], keys: list, counts: list[Counter[str]], toxic: np.ndarray, weight: np.ndarray):
        self.known = set(names)
        self.columns = {(n, step): i * len(STEPS) + k for i, n in enumerate(names) for k, step in enumerate(STEPS)}
        rows = [self._columns_of(c) for c in counts]
        seen = Counter(c for row in rows for c in row)
        total = len(rows)
        self.idf = np.array([1 + math.log((1 + total) / (1 + seen[c])) for c in range(len(self.columns))])
        some = [i for i, row in enumerate(rows) if row]
        none = [i for i, row in enumerate(rows) if not row]
        self.prior = float((weight * toxic).sum() / weight.sum()) if total else 0.0
        # A text without any telling beginning is like the examples without one.
        self.plain = float(((weight * toxic)[none].sum() + 0.5 * self.prior) / (weight[none].sum() + 0.5))
        some.sort(key=lambda i: rows[i])  # alike examples share blocks, which makes the bounds tight
        self.keys = [keys[i] for i in some]
        self.toxic, self.weight = toxic[some], weight[some]
        self.blocks = -(-len(some) // BLOCK)
        self.most = np.zeros((len(self.columns), max(self.blocks, 1)), np.float32)
        postings: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for at, i in enumerate(some):
            values = self.idf[rows[i]] / np.linalg.norm(self.idf[rows[i]])
            for column, value in zip(rows[i], values.tolist()):
                postings.setdefault((column, at // BLOCK), []).append((at % BLOCK, value))
                self.most[column, at // BLOCK] = max(self.most[column, at // BLOCK], value)
        self.postings = {k: (np.array([p for p, _ in v]), np.array([w for _, w in v])) for k, v in postings.items()}

    def _columns_of(self, counts: Counter[str]) -> list[int]:
        return sorted(self.columns[name, step] for name, n in counts.items() for step in STEPS if n >= step)

    def nearest(self, counts: Counter[str]) -> tuple[np.ndarray, np.ndarray]:
        """(examples, cosines) of the ``NEAREST`` examples of positive cosine, nearest first."""
        columns = self._columns_of(counts)
        values = self.idf[columns] / np.linalg.norm(self.idf[columns])
        bounds = values @ self.most[columns]
        best, found = np.zeros(0), np.zeros(0, np.int64)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or (len(best) == NEAREST and bounds[block] + 1e-5 < best[-1]):
                break
            cosines = np.zeros(BLOCK)
            for column, value in zip(columns, values.tolist()):
                if (posting := self.postings.get((column, block))) is not None:
                    cosines[posting[0]] += value * posting[1]
            best = np.concatenate([best, cosines[cosines > 0]])
            found = np.concatenate([found, np.flatnonzero(cosines > 0) + block * BLOCK])
            order = np.lexsort((found, -best))[:NEAREST]
            best, found = best[order], found[order]
        return found, best

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        counts = beginnings(text, self.known)
        if not counts:
            return self.plain, []
        found, cosines = self.nearest(counts)
        votes = cosines**2 * self.weight[found]
        score = (votes @ self.toxic[found] + 0.5 * self.prior) / (votes.sum() + 0.5)
        evidence = [
            {"example": self.keys[i], "similarity": float(c), "toxic": bool(self.toxic[i])}
            for i, c in zip(found[:3].tolist(), cosines[:3].tolist())
        ]
        return float(score), evidence


@keeps_columns
def score_toxicity(documents: DataFrame, key: str, text: str, labelled: DataFrame, toxic: str, text_of: DataFrame | None = None) -> DataFrame:
    """``documents`` with ``score``, 0 to 1, and ``evidence`` for being toxic.

    ``labelled`` has ``key`` and the 0/1 column ``toxic``; the texts are those of
    the same key in ``text_of``, by default ``documents``. Of each label at most
    ``MAX_TOXIC`` and ``MAX_OTHER`` rows are learned from, weighted for the share
    they stand for. ``evidence`` lists the nearest examples with their cosine and
    label. NULL and empty texts, and texts without any sign, score like the
    examples without signs. Without labelled rows every score is 0. Equal texts
    have equal scores. Columns named score or evidence are replaced.
    """
    spark = documents.sparkSession
    label = (F.col(toxic) == 1).alias("_toxic")
    usable = labelled.filter(F.col(toxic).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("_key"), label)
    sizes = {r[0]: r[1] for r in usable.groupBy("_toxic").count().collect()}

    def chosen(which: Column, most: int) -> DataFrame:
        return usable.filter(which).orderBy(F.xxhash64("_key"), "_key").limit(most)

    picked = chosen(F.col("_toxic"), MAX_TOXIC).unionByName(chosen(~F.col("_toxic"), MAX_OTHER))
    texts = (documents if text_of is None else text_of).select(F.col(key).alias("_key"), F.col(text).alias("_words"))
    examples = texts.join(F.broadcast(picked), "_key").persist()
    names = telling_beginnings(examples, "_words", "_toxic")
    known = set(names)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [beginnings(t, known) for t in batch.column(1).to_pylist()]
            lists = [[list(c), list(c.values())] for c in found]
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array([x[0] for x in lists], pa.list_(pa.string())), pa.array([x[1] for x in lists], pa.list_(pa.int32()))],
                ["_key", "_toxic", "names", "counts"],
            )

    kind = usable.schema["_key"].dataType.simpleString()
    key_type = usable.select("_key").limit(0).toArrow().schema.field(0).type
    rows = (
        examples.select("_key", "_words", "_toxic")
        .mapInArrow(reduced, f"_key {kind}, _toxic boolean, names array<string>, counts array<int>")
        .collect()  # at most MAX_TOXIC + MAX_OTHER short rows
    )
    examples.unpersist()
    rows.sort(key=lambda r: (r["_key"], r["_toxic"]))
    is_toxic = np.array([r["_toxic"] for r in rows], bool)
    taken = {k: max(1, int((is_toxic == k).sum())) for k in (True, False)}
    weight = np.array([sizes[bool(k)] / taken[bool(k)] for k in is_toxic], float)
    weight /= weight.min() if len(weight) else 1.0
    index = ExampleIndex(names, [r["_key"] for r in rows], [Counter(dict(zip(r["names"], r["counts"]))) for r in rows], is_toxic.astype(float), weight)
    sent = spark.sparkContext.broadcast(index)
    found = pa.struct([("example", key_type), ("similarity", pa.float64()), ("toxic", pa.bool_())])

    @F.arrow_udf(f"score double, evidence array<struct<example: {kind}, similarity: double, toxic: boolean>>")
    def scored(texts: pa.Array) -> pa.Array:
        results = [sent.value.score(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([s for s, _ in results], pa.float64()), pa.array([e for _, e in results], pa.list_(found))], ["score", "evidence"]
        )

    kept = [c for c in documents.columns if c not in ("score", "evidence")]
    return documents.withColumn("_scored", scored(text)).select(*kept, "_scored.score", "_scored.evidence")
