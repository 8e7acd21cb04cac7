"""Finding stretches of text that repeat the same words over and over.

A run is a stretch of words with a period: words one period apart are equal.
Runs are found with a dictionary of basic factors. For word groups of length 1,
2, 4, ... every group gets a name, equal for equal groups, built from the names
of its halves. The next occurrence of a group, if less than twice the group's
length away, proposes that distance as a period. Any run of two or more periods
has a group that occurs just once per period, so none is missed. Names also
tell how far a proposal extends, by comparing long groups first, then shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.arrow_text import split_words, text_slices

_ONCE = -1  # the name of groups that occur once in their document


def _named(keys: np.ndarray) -> np.ndarray:
    """A name for every key; keys that occur once have none."""
    _, name, count = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(count[name] > 1, name, _ONCE)


def _proposals(name: np.ndarray, size: int) -> np.ndarray:
    """Rows (position, period): groups of ``size`` words and the distance to
    their next occurrence. Neighbours of equal distance lie in the same run,
    so only the first of them is given."""
    at = np.flatnonzero(name != _ONCE)
    at = at[np.argsort(name[at], kind="stable")]
    gap = np.diff(at)
    near = (name[at[1:]] == name[at[:-1]]) & (gap >= size) & (gap < 2 * size)
    first, gap = at[:-1][near], gap[near]
    order = np.lexsort((first, gap))
    first, gap = first[order], gap[order]
    new = np.ones(len(first), dtype=bool)
    new[1:] = (np.diff(first) != 1) | (np.diff(gap) != 0)
    return np.column_stack([first[new], gap[new]])


def _reach(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` on, or before them."""
    start, outside = a, len(levels[0]) - 1
    for k in reversed(range(len(levels))):
        size, name = 1 << k, levels[k]
        while True:
            x, y = (a, b) if forward else (np.where(a >= size, a - size, outside),
                                           np.where(b >= size, b - size, outside))
            step = np.where((name[x] != _ONCE) & (name[x] == name[y]), size, 0)
            a, b = (a + step, b + step) if forward else (a - step, b - step)
            if k < len(levels) - 1 or not step.any():
                break
    return np.abs(a - start)


def find_runs(words: np.ndarray, document: np.ndarray, least_words: int = 24,
              least_periods: int = 3) -> np.ndarray:
    """Rows (start, length, period) of all runs, ordered by start, then period.

    ``words`` holds word codes and ``document`` the document of every word, in
    order. A run has at least ``least_words`` words and ``least_periods`` (3 or
    more) periods, and no shorter period. It ends where its neighbours break it
    or the document ends.
    """
    n = len(words)
    # One place between documents belongs to none, so that no group spans two.
    at = np.arange(n) + document
    name = np.full(n + (int(document[-1]) if n else 0) + 1, _ONCE)
    name[at] = _named(document * (words.max(initial=0) + 1) + words)
    levels, found, size = [], [np.zeros((0, 2), dtype=np.int64)], 1
    while (name != _ONCE).any():
        levels.append(name)
        found.append(_proposals(name, size))
        both = np.flatnonzero((name[:-size] != _ONCE) & (name[size:] != _ONCE))
        longer = np.full(len(name), _ONCE)
        longer[both] = _named(name[both] * len(name) + name[both + size])
        name, size = longer, 2 * size
        if size >= len(name):
            break
    first, period = np.concatenate(found).T
    if not len(first):
        return np.zeros((0, 3), dtype=np.int64)
    before = _reach(levels, first, first + period, forward=False)
    length = before + _reach(levels, first, first + period, forward=True) + period
    long = length >= np.maximum(least_words, least_periods * period)
    runs = np.unique(np.column_stack([first - before, length, period])[long][:, [0, 2, 1]], axis=0)
    runs = runs[:, [0, 2, 1]]
    runs[:, 0] = np.searchsorted(at, runs[:, 0])
    return runs


def collapse_runs(docs: DataFrame, least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """Runs of each text of ``docs`` (doc_id, text), and the text without them.

    Words are divided by ASCII white space and numbered from 0. Returns one row
    per input row: doc_id, n_words, runs (start, length, period; ordered by
    start, then period) and collapsed, the words joined by single blanks, where
    of every run only the first period is left.

    NULL and blank texts have no words, no runs and an empty collapsed text.
    Repeated rows are treated alike, other columns are left out, and an empty
    table gives no rows.
    """
    run = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)),
                        ("collapsed", pa.large_string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, bounds = split_words(part.column("text"), lower=False)
                document = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
                runs = find_runs(codes, document, least_words, least_periods)
                start, length, period = runs.T
                covered = np.zeros(len(codes) + 1, dtype=np.int64)
                np.add.at(covered, start + period, 1)
                np.add.at(covered, start + length, -1)
                kept = np.cumsum(covered)[:-1] == 0
                ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
                left = pa.ListArray.from_arrays(ends.astype(np.int32), words.filter(pa.array(kept)))
                owner = np.searchsorted(bounds, start, side="right") - 1
                rows = pa.StructArray.from_arrays(
                    [pa.array(start - bounds[owner]), pa.array(length), pa.array(period)], fields=list(run))
                cuts = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(cuts, rows),
                     pc.binary_join(left, pa.scalar(" ", pa.large_string()))], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                "collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run that repeats most often for its period, the earliest on ties."""
    return F.aggregate(runs, F.get(runs, 0), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
