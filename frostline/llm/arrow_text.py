"""Working with text columns inside Arrow batches.

The functions run inside Spark tasks. They treat whole batches at once and
keep memory bounded by cutting a batch into slices of limited text volume.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 6 << 20
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows holding at most ``limit`` text bytes.

    A single row above the limit forms a slice of its own.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """Words of every text and the word offsets of the texts.

    Words are separated by ASCII white space; ``lower`` maps A-Z to a-z.
    NULL texts count as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    # ascii_lower misreads arrays that start inside a larger buffer.
    texts = pa.concat_arrays([texts, pa.array([], type=pa.large_string())])
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not filled.all():  # leading and trailing white space leave empty words
        kept = np.concatenate([[0], np.cumsum(filled)])
        words, offsets = words.filter(pa.array(filled)), kept[offsets]
    return words, offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Bijective scrambling of unsigned 64-bit integers."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= _MIX[0]
    x ^= x >> np.uint64(27)
    x *= _MIX[1]
    x ^= x >> np.uint64(31)
    return x


def hash_strings(strings: pa.Array) -> np.ndarray:
    """64-bit hashes of distinct strings, the same in every task."""
    import pandas as pd
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def hash_words(words: pa.Array) -> np.ndarray:
    """64-bit hash of every word; each distinct word is hashed once."""
    if len(words) == 0:
        return np.zeros(0, dtype=np.uint64)
    coded = words.dictionary_encode()
    return hash_strings(coded.dictionary)[coded.indices.to_numpy()]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated index ranges ``start .. start + length - 1``."""
    total = int(lengths.sum())
    if total == 0:
        return np.zeros(0, dtype=np.int64)
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return shift + np.arange(total)


def binary_column(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary array whose rows are the slices of ``flat`` between ``offsets``."""
    flat = np.ascontiguousarray(flat)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer((offsets * flat.itemsize).astype(np.int64)), pa.py_buffer(flat)])
