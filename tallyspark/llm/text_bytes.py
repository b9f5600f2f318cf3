"""Arrow text columns as NumPy bytes, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are worked on at once; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(first, end) row ranges of at most ``SLICE_BYTES`` of text each, or of one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = int(ends[first - 1]) if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield first, end
        first = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, a line break after each, and where each text begins; NULL is empty.

    Eight zero bytes follow, so that eight bytes can be read from any place.
    """
    broken = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), *pa.array(["", "\n"], pa.large_string()))
    _, ends, data = broken.buffers()
    places = np.frombuffer(ends, np.int64)[: len(texts) + 1]
    return np.concatenate([np.frombuffer(data, np.uint8)[: places[-1]], np.zeros(8, np.uint8)]), places[:-1]


def words_at(data: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ``lengths`` (up to 8) bytes from each place on as a number, the first byte highest."""
    every = np.lib.stride_tricks.as_strided(data[:8].view(">u8"), (max(len(data) - 7, 0),), (1,))
    kept = np.clip(lengths, 0, 8).astype(np.uint64) * np.uint64(8)
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    # A shift by all 64 bits is undefined, so no bytes is a case of its own.
    mask = np.where(kept > 0, ones << ((np.uint64(64) - kept) % np.uint64(64)), np.uint64(0))
    return every[places].astype(np.uint64) & mask
