"""Joins that treat NULL keys as equal, and a filter that keeps rows of known keys without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the keys appear once, from the left."""
    if not keys:
        return left.join(right, how=how)
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


# Keys per 64-bit word of a key filter, and the most words it has (16 MB).
KEYS_PER_WORD, MAX_WORDS = 6, 1 << 21


def _key_bits(hashed: Column) -> Column:
    """Three of 64 bits, by the upper bits of a hash."""
    places = [F.shiftrightunsigned(hashed, n).bitwiseAND(F.lit(63)).cast("int") for n in (46, 52, 58)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places])


def among_keys(keys: DataFrame, key: str, max_words: int | None = None) -> Column:
    """A condition on the column ``key``: true for every key in ``keys``, and for few others.

    The condition is a Bloom filter that the query builds before it scans the rows
    to be filtered: about eleven bits per key, so it is small enough for every task
    where the keys themselves are too many to broadcast. About one other key in
    thirty passes; beyond ``KEYS_PER_WORD * MAX_WORDS`` keys, more do. NULL gives NULL.
    The tasks of a stage get a copy for each table that the condition filters, so a
    plan that filters many tables sets a smaller ``max_words``.
    """
    hashed = F.xxhash64(key)
    size = F.least(F.greatest(F.ceil(F.count(key) / KEYS_PER_WORD), F.lit(1)), F.lit(max_words or MAX_WORDS)).cast("long")
    count = keys.agg(size).scalar()
    used = keys.select(F.pmod(hashed, count).alias("at"), _key_bits(hashed).alias("bits"))
    empty = keys.sparkSession.range(1).select(F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("at"), F.lit(0).cast("long").alias("bits"))
    words = used.unionByName(empty).groupBy("at").agg(F.bit_or("bits").alias("bits"))
    held = words.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "bits"))), lambda w: w["bits"])).scalar()
    bits = _key_bits(hashed)
    return F.when(F.col(key).isNotNull(), F.get(held, F.pmod(hashed, count).cast("int")).bitwiseAND(bits) == bits)
