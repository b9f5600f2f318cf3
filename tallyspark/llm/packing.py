"""Documents packed into training sequences of a fixed number of tokens.

Packing is best-fit over sizes in descending order, in bulk-synchronous rounds.
Documents of one length are alike to best-fit, and so are open sequences with
equal gaps; both are kept sorted as runs (size, count). A round sweeps the
documents of one length over the gaps: each run of documents meets its
successor, the run of smallest gaps that hold it, the k-th document taking the
k-th gap, and the gaps shrink; documents without a successor open sequences.
The plan has a few rows per length, whatever the number of documents. Spark
tokenizes, ranks the documents within their length and joins them to the plan.
"""

from __future__ import annotations

import array
import bisect
import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import numbered

# Words whose ids a Python worker keeps; the memory starts afresh beyond it.
WORD_MEMORY = 800_000

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of texts, as bytes of little-endian unsigned 32-bit ids.

    For tokenizers that drop white space and never join characters across it,
    so that a text's ids are those of its words in turn; words are remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ends = [i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]
        self.ends_word = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.ends_word[ends] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: set[str]) -> None:
        known = self.known
        # Letters and digits never share a token with the marks after them.
        heads = {
            w: head
            for w in words
            if (head := w.rstrip(string.punctuation)) != w and head and head[-1].isalnum() and not any(s in w for s in self.special)
        }
        tails = {w[len(head) :] for w, head in heads.items()}
        plain = [w for w in (words - heads.keys()) | set(heads.values()) | tails if w not in known]
        letters = [w for w in plain if w.isalpha()]
        for at in range(0, len(letters), 10_000):
            part = letters[at : at + 10_000]
            ids = self._ids(" ".join(part))
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(part):  # not one last piece per word: each by itself
                known.update((w, self._ids(w).tobytes()) for w in part)
                continue
            data, start = ids.tobytes(), 0
            for w, end in zip(part, (ends * 4).tolist()):
                known[w] = data[start:end]
                start = end
        known.update((w, self._ids(w).tobytes()) for w in plain if w not in known)
        known.update((w, known[head] + known[w[len(head) :]]) for w, head in heads.items())

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), 64):
            split = [t.replace("\n", " ").split(" ") for t in texts[at : at + 64]]
            if len(self.known) > WORD_MEMORY:
                self.known = {"": b""}
            new = set().union(*split).difference(self.known)
            if new:
                self._learn(new)
            get = self.known.__getitem__
            for words in split:
                yield b"".join(map(get, words))


def encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file; a worker loads it once."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_pieces(documents: DataFrame, key: str, text: str, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """(key, piece, start, length, ids_crc32) of every document's token ids.

    A document's ids end with ``end_id``. Those longer than ``capacity`` are cut
    into pieces of that length, the last one shorter.
    """
    kind = documents.schema[key].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        last = array.array("I", [end_id]).tobytes()
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for row, ids in enumerate(encode.encode(texts)):
                ids += last
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                [key, "piece", "start", "length", "ids_crc32"],
            )

    return documents.select(key, text).mapInArrow(pieces, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first_rank, count, first_sequence, offset) that place every document.

    ``counts`` has the number of documents of each length, 1 to ``capacity``.
    Documents ``first_rank .. first_rank + count - 1`` of a length go, one each,
    into as many sequences from ``first_sequence`` on, at ``offset``.
    """
    plan = []
    runs: dict[int, list[tuple[int, int]]] = {}  # gap: runs (first sequence, count)
    gaps: list[int] = []  # those with runs, ascending

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in runs:
                bisect.insort(gaps, gap)
            runs.setdefault(gap, []).append((first, count))

    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            successor = bisect.bisect_left(gaps, length)
            if successor < len(gaps):
                gap = gaps[successor]
                first, count = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[successor]
                n = min(count, left)
                leave(gap, first + n, count - n)
                leave(gap - length, first, n)
                plan.append((length, rank, n, first, capacity - gap))
                rank, left = rank + n, left - n
                continue
            each = capacity // length
            n = -(-left // each)
            for layer in range(each):
                here = min(n, left)
                if here:
                    plan.append((length, rank, here, opened, layer * length))
                rank, left = rank + here, left - here
                if here < n:
                    leave(capacity - layer * length, opened + here, n - here)
                    leave(capacity - (layer + 1) * length, opened, here)
                    break
            else:
                leave(capacity - each * length, opened, n)
            opened += n
    return plan


def pack_documents(documents: DataFrame, key: str, text: str, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """(key, piece, start, length, ids_crc32, sequence_id, offset) of every document.

    Each document's ids, ended by id 0, go whole into one sequence; only those
    longer than ``capacity`` are cut. Sequences are filled from offset 0 without
    gaps. NULL and empty texts are documents of the one end id; repeated rows are
    packed one by one; other columns of ``documents`` are left out.
    """
    pieces = token_pieces(documents, key, text, tokenizer, capacity)
    ranked, counts = numbered(pieces, "length", "_rank", "pieces")
    plan = best_fit_plan({r["length"]: r["rows"] for r in counts.collect()}, capacity)  # a row per length
    length, rank, _, first, at = (np.array(c, np.int64) for c in zip(*sorted(plan))) if plan else [np.zeros(0, np.int64)] * 5
    span = np.int64(1) << 50  # lengths in order, ranks in order within each
    sent = documents.sparkSession.sparkContext.broadcast((length * span + rank, rank, first, at))

    @F.arrow_udf("sequence_id long, offset long")
    def placed(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        starts, first_rank, sequence, offset = sent.value
        rank = ranks.to_numpy(zero_copy_only=False)
        run = np.searchsorted(starts, lengths.to_numpy(zero_copy_only=False) * span + rank, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequence[run] + rank - first_rank[run]), pa.array(offset[run])], ["sequence_id", "offset"])

    return ranked.withColumn("_to", placed("length", "_rank")).select(
        key, "piece", "start", "length", "ids_crc32", "_to.sequence_id", "_to.offset"
    )
