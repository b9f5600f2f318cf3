"""Passages that repeat across documents, removed line-wise but for one copy.

Documents are cut into chunks of lines where their content says so: a rolling
hash over the hashes of neighbouring lines chooses the lines at which chunks
begin, so the same passage gives the same chunks whatever stands before it. Chunks
that occur more than once are compared byte by byte, and each copy is extended by
the lines around it that are equal too. So a passage goes as a whole, though the
chunks at its ends would reach beyond it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import among_keys
from ..functions.shared import written

# A run of lines is a passage from this many characters (about fifteen words) or lines on.
PASSAGE_CHARS, PASSAGE_LINES = 90, 8
# A chunk with more than one in so many of all occurrences is common. There are at most as many such chunks.
COMMON = 1000


def _let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is computed once however often a lambda in it refers to it."""
    return F.transform(F.array(value), result)[0]


def _needed(run: Column) -> Column:
    """How many lines of a run make a passage; 0 if all don't."""

    def more(sum_: Column, line: Column) -> Column:
        longer = F.struct((sum_["chars"] + F.length(line)).alias("chars"), (sum_["lines"] + 1).alias("lines"))
        return F.when(sum_["chars"] >= PASSAGE_CHARS, sum_).otherwise(longer)

    def enough(sum_: Column) -> Column:
        return F.when((sum_["chars"] >= PASSAGE_CHARS) | (sum_["lines"] == PASSAGE_LINES), sum_["lines"]).otherwise(0)

    return F.aggregate(run, F.struct(F.lit(0).alias("chars"), F.lit(0).alias("lines")), more, enough)


def _written_lines(text: Column) -> Column:
    """The lines of a text that aren't blank."""
    return F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line)) > 0)


def _chunks(lines: Column) -> Column:
    """Chunks of an array of lines as (first, size): places from 1, and numbers of lines.

    Of the rolling hashes at two neighbouring lines the smaller one begins a chunk,
    so three lines of a passage hold a beginning that all its copies share. Lines
    that are a passage by themselves are chunks.
    """

    def begins(rolling: Column) -> Column:
        def at(i: Column) -> Column:
            own = rolling[i - 1]
            chosen = (own <= F.get(rolling, i)) | (own < F.get(rolling, i - 2))
            size = F.when(F.length(lines[i - 1]) >= PASSAGE_CHARS, 1).when(chosen, _needed(F.slice(lines, i, PASSAGE_LINES))).otherwise(0)
            return F.struct(i.alias("first"), size.alias("size"))

        return F.filter(F.transform(F.sequence(F.lit(1), F.size(lines)), at), lambda chunk: chunk["size"] > 0)

    def rolled(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: F.coalesce(F.xxhash64(h, F.get(hashes, i + 1)), h))

    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    return F.when(F.size(lines) > 0, _let(_let(hashes, rolled), begins))


def _with_surroundings(lines: Column) -> Column:
    """Chunks with their text and the short lines next to them, nearest first."""

    def short(run: Column) -> Column:
        """Lines up to the first that is a chunk by itself."""
        ended = F.array_position(F.transform(run, lambda line: F.length(line) >= PASSAGE_CHARS), True).cast("int")
        return F.when(ended > 0, F.slice(run, 1, F.greatest(ended - 1, F.lit(0)))).otherwise(run)

    def described(chunk: Column) -> Column:
        first, size = chunk["first"], chunk["size"]
        before = F.reverse(F.slice(lines, F.greatest(first - 2, F.lit(1)), F.least(first - 1, F.lit(2))))
        return F.struct(
            first.alias("first"),
            (first + size - 1).alias("last"),
            F.array_join(F.slice(lines, first, size), "\n").alias("body"),
            short(before).alias("before"),
            short(F.slice(lines, first + size, PASSAGE_LINES)).alias("after"),
        )

    return F.transform(_chunks(lines), described)


def _alike(a: str, b: str) -> Column:
    """How many lines two arrays have in common from the first on."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    return F.when(differs > 0, differs - 1).otherwise(F.size(a))


def drop_repeated_passages(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``documents`` with repeated passages of whole lines taken out of ``text``.

    Lines in a row are a passage if they have ``PASSAGE_CHARS`` characters
    together, or are ``PASSAGE_LINES`` lines; blank lines between them don't
    count. Of equal passages the one in the document of the smallest key, a long,
    stays, at its first place there; NULL keys come last. Runs of three or more
    lines beyond a passage's length are found wherever they stand, shorter ones
    only where a chunk happens to begin. All other lines stay as they are, in
    order, so text without repeated passages is unchanged. A document made of
    repeated passages alone keeps its row with an empty text; NULL and empty texts
    stay, and texts of any length are read whole. Repeated rows (equal key and
    text) count as one document, and are changed alike. Other columns may have any
    name.
    """
    columns = documents.columns
    rows = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"),
        F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.col(text).alias("text"),
        F.xxhash64(text).alias("print"),
    )
    filled = rows.filter(F.length("text") > 0).select("doc", "print", _written_lines(F.col("text")).alias("lines"))
    hashed = filled.select(
        F.explode(_let(F.col("lines"), lambda own: F.transform(_chunks(own), lambda c: F.xxhash64(F.array_join(F.slice(own, c["first"], c["size"]), "\n"))))).alias("hash")
    )
    repeated = written(hashed.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash"), "repeated-chunks")

    # Only chunks whose hash repeats are compared; the filter lets few others pass.
    chunks = filled.select("doc", "print", F.inline(_let(F.col("lines"), _with_surroundings))).withColumn("hash", F.xxhash64("body"))
    found = written(chunks.filter(among_keys(repeated, "hash")), "chunks")
    kept = written(
        found.groupBy("hash")
        .agg(
            F.count("*").alias("n"),
            # Equal bytes, not only equal hashes: all texts of a hash lie between its least and greatest.
            (F.min("body") == F.max("body")).alias("equal"),
            F.min(F.struct("doc", "print", "first", "last", "before", "after")).alias("kept"),
        )
        .filter("n > 1 AND equal")
        .select("hash", "n", "kept"),
        "kept-chunks",
    )
    # Common chunks are few, so their copies needn't meet in one task.
    common = F.col("n") * COMMON > found.count()
    copies = found.drop("body")
    pairs = copies.join(F.broadcast(kept.filter(common)), "hash").unionByName(copies.join(kept.filter(~common), "hash"))
    # In text of one repeated line, places that reach into the kept one are part of it.
    in_kept = (F.col("doc") == F.col("kept.doc")) & (F.col("print") == F.col("kept.print")) & (F.col("first") <= F.col("kept.last"))
    taken = written(
        pairs.filter(~in_kept)
        .select(
            "doc", "print",
            F.struct((F.col("first") - _alike("before", "kept.before")).alias("first"), (F.col("last") + _alike("after", "kept.after")).alias("last")).alias("run"),
        )
        .groupBy("doc", "print")
        .agg(F.collect_set("run").alias("taken")),
        "taken-lines",
    )

    def rest(lines: Column) -> Column:
        """The lines of a text without those taken, which are counted without blank ones."""
        places = F.filter(F.sequence(F.lit(1), F.size(lines)), lambda i: F.length(F.trim(F.element_at(lines, i))) > 0)

        def left(own: Column) -> Column:
            gone = F.flatten(F.transform("taken", lambda run: F.sequence(F.element_at(own, run["first"]), F.element_at(own, run["last"]))))
            return F.array_join(F.transform(F.array_except(F.sequence(F.lit(1), F.size(lines)), gone), lambda i: F.element_at(lines, i)), "\n")

        return _let(places, left)

    # Documents that surely keep all lines aren't shuffled.
    touched = F.coalesce(among_keys(taken, "print"), F.lit(False))
    changed = rows.filter(touched).join(taken, ["doc", "print"], "left")
    shorter = F.when(F.col("taken").isNull(), F.col("text")).otherwise(_let(F.split("text", "\n"), rest))
    return (
        rows.filter(~touched).select("row", "text")
        .unionByName(changed.select("row", shorter.alias("text")))
        .select(*(F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in columns))
    )
