"""Quality scores of texts, learned from labelled ones by how the texts are written.

A text is described by measures of its characters, words and lines. An additive
model over them (``additive_model``) gives the probability of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .additive_model import AdditiveModel
from .text_bytes import slices, text_bytes, words_at

# Labelled texts that are learned from: those of the smallest hashes of their keys.
MAX_LABELLED = 20_000

SPACE, UPPER, LOWER, DIGIT, STOP, SYMBOL, OTHER = range(7)
_KIND = np.array(
    [
        SPACE if chr(b) in " \t\n\v\f\r" else UPPER if 65 <= b <= 90 else LOWER if 97 <= b <= 122
        else DIGIT if 48 <= b <= 57 else STOP if chr(b) in ".,;:!?'\"()-" else SYMBOL if b < 128 else OTHER
        for b in range(256)
    ],
    np.uint8,
)
MEASURES = 19
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def _distinct(texts: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Different hashes in each of ``count`` texts, and how often the commonest one occurs."""
    # A text's number in the upper bits keeps its hashes together; a slice has less than 2^22 texts.
    keys = np.sort((texts.astype(np.uint64) << np.uint64(42)) | (hashes >> np.uint64(22)))
    runs = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    owner = (keys[runs] >> np.uint64(42)).astype(np.int64)
    most = np.zeros(count)
    np.maximum.at(most, owner, np.diff(np.append(runs, len(keys))))
    return np.bincount(owner, minlength=count), most


def measures(texts: pa.Array) -> np.ndarray:
    """``MEASURES`` numbers for each text of a slice, from the whole text; all finite."""
    padded, begins = text_bytes(texts)
    data = padded[:-8]
    count, ends = len(texts), np.append(begins[1:], len(data))
    size = ends - begins - 1
    kind = _KIND[data]
    of_kind = [np.add.reduceat(kind == k, begins, dtype=np.int64) for k in range(7)]
    letters = of_kind[UPPER] + of_kind[LOWER]
    mark = (kind == STOP) | (kind == SYMBOL)
    doubled = np.add.reduceat(np.append(mark[1:] & (data[1:] == data[:-1]), False), begins, dtype=np.int64)

    edges = np.flatnonzero(np.diff(np.concatenate([[False], kind != SPACE, [False]])))
    first, end = edges[::2], edges[1::2]
    owner, length = np.searchsorted(begins, first, "right") - 1, end - first
    words = np.bincount(owner, minlength=count)
    hashes = (words_at(padded, first, length) * _ODD[0]) ^ (words_at(padded, np.maximum(end - 8, first), length) * _ODD[1]) ^ (length.astype(np.uint64) * _ODD[2])
    hashes *= _ODD[0]
    follows = owner[1:] == owner[:-1]
    pairs = (hashes[:-1] * _ODD[1] + hashes[1:])[follows]
    repeated = np.bincount(owner[1:][follows & (hashes[1:] == hashes[:-1])], minlength=count)
    marks = np.concatenate([[0], np.cumsum(mark)])
    bare = marks[end] - marks[first] == length
    closed = np.isin(data[end - 1], np.frombuffer(b".!?", np.uint8))
    capital = kind[first] == UPPER
    longest = np.zeros(count)
    np.maximum.at(longest, owner, length)

    # A line is known by the sum of its words' hashes.
    line = np.searchsorted(np.flatnonzero(data == 10), first)
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    lines = np.bincount(owner[starts], minlength=count)
    line_hashes = np.add.reduceat(hashes, starts) * _ODD[2] if len(starts) else hashes
    some_lines, _ = _distinct(owner[starts], line_hashes, count)
    different, most = _distinct(owner, hashes, count)
    different_pairs, _ = _distinct(owner[1:][follows], pairs, count)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    def among(which: np.ndarray) -> np.ndarray:
        return share(np.bincount(owner[which], minlength=count), words)

    return np.column_stack([
        size, words, share(size - of_kind[SPACE] + 1, words), longest, share(words, lines),
        share(of_kind[UPPER], letters), share(of_kind[DIGIT], size), share(of_kind[STOP], size), share(of_kind[SYMBOL], size), share(of_kind[OTHER], size),
        share(doubled, size), share(repeated, words), share(different, words), share(most, words), share(different_pairs, words - 1),
        share(some_lines, lines), among(bare), among(closed), among(capital),
    ])


def _all_measures(texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, MEASURES)), *(measures(texts.slice(a, b - a)) for a, b in slices(texts))])


def learn_quality(documents: DataFrame, key: str, text: str, labelled: DataFrame, good: str) -> AdditiveModel:
    """A model of the 0/1 column ``good``, from at most ``MAX_LABELLED`` labelled keys found in ``documents``."""
    labels = (
        labelled.filter(F.col(good).isNotNull() & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.max((F.col(good) == 1).cast("int")).alias("good"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(MAX_LABELLED)
    )

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.FixedSizeListArray.from_arrays(pa.array(_all_measures(batch.column(2)).ravel()), MEASURES)
            yield pa.record_batch([batch.column(0), batch.column(1), rows.cast(pa.list_(pa.float64()))], ["key", "good", "measures"])

    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = labels.schema["key"].dataType.simpleString()
    found = (
        texts.join(F.broadcast(labels), "key")
        .select("key", "good", "text")
        .mapInArrow(measured, f"key {kind}, good int, measures array<double>")
        .groupBy("key")  # a repeated key is one example
        .agg(F.max("good").alias("good"), F.min("measures").alias("measures"))
        .orderBy(F.xxhash64("key"), "key")
        .toArrow()
    )
    rows = found.column("measures").combine_chunks().flatten().to_numpy(zero_copy_only=False) if len(found) else np.zeros(0)
    return AdditiveModel(rows.reshape(-1, MEASURES), found.column("good").to_numpy().astype(float))


def score_quality(documents: DataFrame, key: str, text: str, labelled: DataFrame, good: str) -> DataFrame:
    """``documents`` with ``score``, the probability of 0 to 1 that a text is of good quality.

    ``labelled`` has ``key`` and the 0/1 column ``good``; only labels that are
    documents' keys teach anything. Whole texts are measured, of any length. NULL
    texts score like empty ones, equal texts alike. Without labels every score is
    0.5. Repeated rows are each scored; a column named score is replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(learn_quality(documents, key, text, labelled, good))

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.predict(_all_measures(texts)), pa.float64())

    return documents.select(*(c for c in documents.columns if c != "score"), score(text).alias("score"))
