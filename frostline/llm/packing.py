"""Packing tokenised documents into training sequences of a fixed window.

Best-fit decreasing: a document longer than the window is first cut into full
windows; the remaining pieces are placed, longest first, into the open
sequence with the tightest sufficient room. A segment tree over remaining
capacities finds that sequence in a logarithmic number of steps.

Pieces are packed inside the task that tokenised them, a bounded number of
tokens at a time, so nothing is shuffled and memory does not depend on the
input. Only the last few sequences of every such group stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.arrow_text import binary_column, spread, text_slices
from frostline.llm.tokenizing import encoder

GROUP_TOKENS = 12 << 20
_SEQUENCE_BITS = 33  # sequences of one task; the task's number stands above


class CapacityTree:
    """Open sequences by remaining capacity, with tightest-fit lookup."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.used = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, sequence: int, capacity: int) -> None:
        self.open[capacity].append(sequence)
        node = capacity + self.leaves
        while node:
            self.used[node] += 1
            node >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (sequence, capacity) with the least capacity >= need."""
        node, used = need + self.leaves, self.used
        if not used[node]:
            # Climb until a right-hand neighbour holds an open sequence.
            while node > 1 and (node & 1 or not used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if used[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        sequence = self.open[capacity].pop()
        while node:
            used[node] -= 1
            node >>= 1
        return sequence, capacity


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Place pieces of ``lengths`` (1 to ``window``) into sequences.

    Returns each piece's sequence and offset, and the number of sequences.
    Pieces of equal length are placed in their given order.
    """
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    tree, count = CapacityTree(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = tree.take_tightest(need)
        if found is None:
            found, count = (count, window), count + 1
        sequence[i], offset[i] = found[0], window - found[1]
        if found[1] > need:
            tree.add(found[0], found[1] - need)
    return sequence, offset, count


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 4096, end_id: int = 2,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences.

    Returns one row per piece: doc_id, start (the document's tokens before the
    piece), length, ids (unsigned 32-bit little-endian), doc_tokens,
    sequence_id and offset (place in the sequence, without gaps from 0).

    Every document ends with ``end_id``, so NULL and empty texts give one
    piece of one token. Repeated or NULL doc_ids are packed like any other
    row; other columns are ignored. An empty table gives no rows.
    """
    schema = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
    arrow_schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()),
                              ("length", pa.int64()), ("ids", pa.large_binary()),
                              ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                              ("offset", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        first = TaskContext.get().partitionId() << _SEQUENCE_BITS
        narrow = np.uint16 if encoder(vocabulary).size <= 1 << 16 else np.uint32
        held: list[tuple[np.ndarray, ...]] = []

        def rows(doc, start, length, flat, total, sequence, offset) -> Iterator[pa.RecordBatch]:
            ends = np.concatenate([[0], np.cumsum(length)])
            for a in range(0, len(length), 1000):
                b = min(a + 1000, len(length))
                ids = flat[ends[a]:ends[b]].astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [doc.slice(a, b - a), pa.array(start[a:b]), pa.array(length[a:b]),
                     binary_column(ids, ends[a:b + 1] - ends[a]), pa.array(total[a:b]),
                     pa.array(sequence[a:b]), pa.array(offset[a:b])], schema=arrow_schema)

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first
            if not held:
                return
            doc = pa.concat_arrays([h[0] for h in held])
            start, length, total = (np.concatenate([h[k] for h in held]) for k in (1, 2, 4))
            flat = np.concatenate([h[3] for h in held])
            held.clear()
            sequence, offset, count = best_fit_decreasing(length, window)
            yield from rows(doc, start, length, flat, total, first + sequence, offset)
            first += count

        pending = 0
        for batch in batches:
            for part in text_slices(batch):
                ids, bounds = encode(part.column("text"), end_id)
                total = np.diff(bounds)
                full, rest = total // window, total % window
                doc = part.column("doc_id")
                # Full windows are sequences of their own.
                n_full = int(full.sum())
                if n_full:
                    owner = np.repeat(np.arange(len(total)), full)
                    start = spread(np.zeros(len(full), dtype=np.int64), full) * window
                    length = np.full(n_full, window)
                    yield from rows(doc.take(pa.array(owner)), start, length,
                                    ids[spread(bounds[:-1][owner] + start, length)],
                                    total[owner], first + np.arange(n_full),
                                    np.zeros(n_full, dtype=np.int64))
                    first += n_full
                left = np.flatnonzero(rest)
                start = full[left] * window
                held.append((doc.take(pa.array(left)), start, rest[left],
                             ids[spread(bounds[:-1][left] + start, rest[left])].astype(narrow),
                             total[left]))
                pending += int(rest.sum())
                if pending >= group_tokens:
                    yield from flush()
                    pending = 0
        yield from flush()

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
            .mapInArrow(pack, schema))
