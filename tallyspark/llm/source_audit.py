"""How the sources of a language differ in their words.

Terms are counted inside the tasks: those of up to 8 or 16 bytes are packed into
one or two 64-bit words, radix-sorted and counted as runs; longer ones are sorted
as bytes, in buckets by length. What leaves a task is one row per group and term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shared import written
from .text_bytes import slices, text_bytes, words_at

# Distinct terms of a task that are held before they are passed on.
HELD_TERMS = 1_000_000
# Shares are whole parts of this.
PARTS = 1_000_000_000
# Cells (terms by sources) of a table of shares that is compared at once.
CELLS = 1 << 20

# What each byte becomes in a term: letters lower-cased, bytes of other scripts as they are, all else 0.
_TERM_BYTE = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """Stable order by unsigned integer columns, the last one first in rank, by 16 bits at a time."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, key.dtype.itemsize * 8, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                # NumPy's stable sort of 16-bit integers is a radix sort.
                order = order[np.argsort(digit[order], kind="stable")]
    return order


class TermCounts:
    """Occurrences and documents by (group, term), kept apart by length of term."""

    def __init__(self) -> None:
        # bytes a term may have -> columns: the term's words (or bytes), group, occurrences, documents
        self.buckets: dict[int, list[list[np.ndarray]]] = {}

    def add(self, texts: pa.Array, groups: np.ndarray) -> None:
        """Counts the terms of a slice of texts; ``groups`` has the group of each text."""
        data, begins = text_bytes(texts)
        data = _TERM_BYTE[data]
        inside = np.concatenate([[False], data != 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        texts_of = np.searchsorted(begins, starts, "right") - 1
        widths = np.full(len(lengths), 8)
        while (short := widths < lengths).any():
            widths[short] *= 2
        for width in np.unique(widths).tolist():
            own = np.flatnonzero(widths == width)
            at, length = starts[own], lengths[own]
            if width <= 16:
                term = [words_at(data, at + part, length - part) for part in range(0, width, 8)]
            else:
                term = [np.array([data[a : a + n].tobytes() for a, n in zip(at.tolist(), length.tolist())], f"S{width}")]
            self._count(width, [*term, groups[texts_of[own]], np.ones(len(own), np.int64)], texts_of[own])

    def _count(self, width: int, columns: list[np.ndarray], documents: np.ndarray) -> None:
        """Adds a run of equal (group, term) as one row; ``documents`` are text numbers."""
        *keys, occurrences = columns
        order = self._order(width, keys)
        keys, documents = [k[order] for k in keys], documents[order]
        new = _changes(keys)
        runs = np.flatnonzero(new)
        # Texts of a run are in order, since the sort is stable.
        new[1:] |= documents[1:] != documents[:-1]
        counted = [np.add.reduceat(x, runs) for x in (occurrences[order], new.astype(np.int64))]
        self.buckets.setdefault(width, []).append([*(k[runs] for k in keys), *counted])

    @staticmethod
    def _order(width: int, keys: list[np.ndarray]) -> np.ndarray:
        *term, group = keys
        if width <= 16:
            return radix_order([*term[::-1], group])
        return np.lexsort((term[0], group))

    def merge(self) -> int:
        """Brings equal terms of all slices together; returns how many are held."""
        for width, parts in self.buckets.items():
            columns = [np.concatenate(c) for c in zip(*parts)]
            keys, counts = columns[:-2], columns[-2:]
            order = self._order(width, keys)
            keys = [k[order] for k in keys]
            runs = np.flatnonzero(_changes(keys))
            self.buckets[width] = [[*(k[runs] for k in keys), *(np.add.reduceat(c[order], runs) for c in counts)]]
        return sum(len(part[0]) for parts in self.buckets.values() for part in parts)

    def held(self) -> int:
        return sum(len(part[0]) for parts in self.buckets.values() for part in parts)

    def take(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """(terms, groups, occurrences, documents) of all that is held, which is then forgotten."""
        for width, parts in self.buckets.items():
            for *term, groups, occurrences, documents in parts:
                raw = np.stack(term, 1).astype(">u8") if width <= 16 else term[0]
                letters = np.ascontiguousarray(raw).view(np.uint8).reshape(len(groups), width)
                # Terms hold no zero bytes, so the others are the term.
                ends = np.concatenate([[0], np.cumsum(np.count_nonzero(letters, axis=1))])
                buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters[letters != 0])]
                yield pa.Array.from_buffers(pa.large_string(), len(groups), buffers), groups, occurrences, documents
        self.buckets = {}


def _changes(keys: list[np.ndarray]) -> np.ndarray:
    """True where any of the sorted keys differs from the row before."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def count_terms(documents: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """(lang, source, term, occurrences, documents), several rows of a term from different tasks."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[tuple[str, str], int] = {}
        counts = TermCounts()

        def passed_on() -> Iterator[pa.RecordBatch]:
            names = [pa.array(c, pa.string()) for c in zip(*numbers)]
            for terms, groups, *sums in counts.take():
                own = [n.take(pa.array(groups)) for n in names]
                yield pa.record_batch([*own, terms.cast(pa.string()), *(pa.array(s) for s in sums)], ["lang", "source", "term", "occurrences", "documents"])

        limit = HELD_TERMS
        for batch in batches:
            texts = batch.column(0)
            pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            groups = np.array([numbers.setdefault(p, len(numbers)) for p in pairs], np.uint32)
            for first, end in slices(texts):
                counts.add(texts.slice(first, end - first), groups[first:end])
                if counts.held() > limit:
                    held = counts.merge()
                    limit = max(HELD_TERMS, 2 * held)
                    if held > HELD_TERMS:
                        yield from passed_on()
                        limit = HELD_TERMS
        counts.merge()
        yield from passed_on()

    rows = documents.select(text, *(F.coalesce(c, F.lit("")) for c in (lang, source)))
    return rows.mapInArrow(counted, "lang string, source string, term string, occurrences long, documents long")


def _share(count: Column, size: str) -> Column:
    """Part of the group that a term makes up, in whole ``PARTS``; exact for any size."""
    top = (count + 2).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return 1 + F.call_function("div", top, F.col(size).cast("decimal(20,0)"))


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _common_terms(rows: DataFrame) -> DataFrame:
    """(lang, source, other, value): what terms that both sources have add to their divergence.

    ``rows`` are (lang, term, source, p, least), a term's rows together. The value
    is by how much a term's divergence differs from the sum of what either source
    alone would add, so that a source without the term adds nothing.
    """

    def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, str, str], int] = {}

        def add(table: pa.Table) -> None:
            for lang in table.column("lang").unique().to_pylist():
                own = table.filter(pc.equal(table.column("lang"), lang))
                terms = own.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
                coded = own.column("source").combine_chunks().dictionary_encode()
                names, at = coded.dictionary.to_pylist(), coded.indices.to_numpy()
                p, least = (own.column(c).to_numpy() for c in ("p", "least"))
                zero = np.zeros(len(names), np.int64)
                zero[at] = least
                step = max(1, CELLS // len(names))
                for first in range(0, int(terms.max()) + 1, step):
                    rows = np.flatnonzero((terms >= first) & (terms < first + step))
                    shares = np.tile(zero, (int(terms[rows].max()) + 1 - first, 1))
                    shares[terms[rows] - first, at[rows]] = p[rows]
                    for s, name in enumerate(names[:-1]):
                        has = shares[shares[:, s] != zero[s], s:]  # the smallest share means no more than none
                        mine, others, none = has[:, :1], has[:, 1:], zero[s + 1 :]
                        value = (f(mine, others) - f(mine, none) - f(zero[s], others) + f(zero[s], none)).sum(0)
                        for other, v in zip(names[s + 1 :], value.tolist()):
                            if v:
                                sums[lang, name, other] = sums.get((lang, name, other), 0) + v

        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            # The last term may go on in the next batch.
            same = pc.and_(*(pc.equal(table.column(c), table.column(c)[-1]) for c in ("lang", "term")))
            cut = len(table) - pc.sum(same).as_py()
            if cut:
                add(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None and len(rest):
            add(rest)
        found = [(*k, v) for k, v in sums.items()]
        columns = list(zip(*found)) if found else [[]] * 4
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.string(),) * 3 + (pa.int64(),))], ["lang", "source", "other", "value"])

    half = rows.select("lang", "term", "source", "p", "least").mapInArrow(compared, "lang string, source string, other string, value long")
    return half.unionByName(half.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))


def audit_sources(documents: DataFrame, text: str, lang: str, source: str, least_documents: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Terms are runs of letters and of characters beyond ASCII, with A-Z lower-cased;
    a language's terms are those in at least ``least_documents`` of its rows. A
    term's share of a source is smoothed by two occurrences. ``part`` is

    * ``pair``: every other source of the language, by the sum over all terms of the
      squared difference of their shares over the shares' sum;
    * ``term``: the ``top`` terms that the source has more of than the language, by
      that term's part of the sum.

    All arithmetic is in whole numbers. NULL text, language and source count as
    empty; a source without terms is still compared, and a language without terms
    has pairs of value 0. Repeated rows count as often as they occur. Texts may be
    of any length; an empty table gives no rows.
    """
    group, term = ["lang", "source"], Window.partitionBy("lang", "term")
    terms = written(
        count_terms(documents, text, lang, source)
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("occurrences").alias("count"), F.sum("documents").alias("documents"))
        .withColumns({
            "everywhere": F.sum("documents").over(term),
            "lang_count": F.sum("count").over(term),
            "first": (F.row_number().over(term.orderBy("source")) == 1).cast("long"),
        })
        .filter(F.col("everywhere") >= least_documents)
        .select("lang", "source", "term", "count", "lang_count", "first"),
        "terms",
    )
    of_lang = terms.groupBy("lang").agg(F.sum("count").alias("lang_size"), F.sum("first").alias("kept"))
    sizes = terms.groupBy(*group).agg(F.sum("count").alias("size"))
    twice = 2 * F.col("kept")
    groups = written(
        documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))))
        .distinct()
        .join(sizes, group, "left")
        .join(of_lang, "lang", "left")
        .na.fill(0)
        .withColumns({"size": F.col("size") + twice, "lang_size": F.col("lang_size") + twice})
        .withColumn("least", F.when(F.col("kept") > 0, _share(F.lit(0), "size")).otherwise(1)),
        "sources",
    )
    shares = terms.join(groups, group).select(
        *group, "term", "least", _share(F.col("count"), "size").alias("p"), _share(F.col("lang_count"), "lang_size").alias("q")
    )
    found = shares.filter("p > q").select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value"))

    others = groups.select("lang", F.col("source").alias("other"), F.col("least").alias("other_least"))
    base = _divergence(F.col("least"), F.col("other_least"))
    both = [*group, "other"]
    none = groups.join(others, "lang").filter("source <> other").select(*both, (F.col("kept") * base).alias("value"))
    # What a source's terms add where the other one lacks them; terms of equal share add alike.
    alone = (
        shares.groupBy(*group, "least", "p")
        .agg(F.count("*").alias("terms"))
        .join(others, "lang")
        .filter("source <> other")
        .groupBy(*both)
        .agg(F.sum(F.col("terms") * (_divergence(F.col("p"), F.col("other_least")) - base)).alias("value"))
    )
    common = _common_terms(shares.repartition("lang", "term").sortWithinPartitions("lang", "term"))
    turned = alone.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
    pairs = (
        none.unionByName(alone).unionByName(turned).unionByName(common)
        .groupBy(*both)
        .agg(F.sum("value").alias("value"))
        .select(*group, F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    )
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionByName(found.withColumn("rank", place).filter(F.col("rank") <= top))
