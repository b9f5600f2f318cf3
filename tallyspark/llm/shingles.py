"""Word and shingle hashes of whole Arrow batches of texts, without a Python loop.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PART_BYTES = 2 << 20  # texts handled at once; a longer text is handled alone

_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)

# Bytes in lower case; white space (blank, and tab to carriage return) as 0.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[32, *range(9, 14)]] = 0

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes whose bits all depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of them."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, PART_BYTES), np.uint64(base))
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def text_parts(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets of the rows in them) of slices of ``texts``; NULL as empty."""
    texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + PART_BYTES, "right")) - 1)
        yield row, end, data[ends[row] : ends[end]], ends[row : end + 1] - ends[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, word offsets of the rows, byte starts, byte ends) of all words."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none
    letters = _LETTERS[data]
    inside = letters != 0
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters * power[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets), starts, ends


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, shingle offsets of the rows, first word) of all runs of ``length`` words.

    A row of fewer words has one shingle, the whole row; one without words has none.
    """
    counts = np.diff(offsets)
    shingles = np.where(counts == 0, 0, np.maximum(counts - length + 1, 1))
    ends = np.concatenate([[0], np.cumsum(shingles)])
    row = np.repeat(np.arange(len(counts)), shingles)
    first = offsets[:-1][row] + np.arange(ends[-1]) - ends[:-1][row]
    total = np.zeros(len(first), np.uint64)
    short = counts[row] < length
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    for k in range(length):
        here = padded[first + k]
        if short.any():
            here = np.where(short & (k >= counts[row]), np.uint64(0), here)
        total = total * _WORD_STEP + here
    return mixed(total), ends, first
