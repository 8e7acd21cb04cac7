"""Scoring documents with a probabilistic suffix tree over words.

The tree's root holds the word frequencies of the corpus; a node is a context
of one or more preceding words. A context is kept if its next-word frequencies
diverge enough from those of the context without its first word, so contexts
have different lengths. A word's probability comes from the longest kept
suffix of the words before it, smoothed towards the next shorter one.

Counts of all contexts outgrow any single machine. The texts are cut into
blocks, stored once as word numbers; for each context length the blocks send
their distinct (context, next word) pairs to buckets, which add up counts over
all blocks, test the contexts, and send the totals back to the blocks asking.
From length to length a block carries only the tokens whose contexts may still
grow, and adds what each length changes to the scores of its documents.

Once few tokens are left, they are sent with several of the words before their
contexts. All occurrences of a context meet in one bucket, which then tests its
longer ones too, so long repeated passages need few exchanges.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.arrow_text import hash_words, mix64, split_words, text_slices
from frostline.llm.storage import forget, locate
from frostline.session import run_root, shared_dir, shuffles_released

BLOCK_BYTES = 10 << 20
BUCKET_CHARS = 10 << 20
DISCOUNT = 0.75  # taken from each count and given to the shorter context
EVIDENCE = 1.0  # nats by which a kept context improves on its parent
SPREAD_COUNT = 1 << 16  # contexts this frequent are dealt over all buckets,
SPREAD_SHARE = 1 << 20  # if they also hold one in so many training tokens
LEAST_STEPS = 4  # fewer lengths than this are tested one by one
MOST_STEPS = 256
GROUP_WORDS = 1 << 25  # most words sent along with all occurrences of one context
_OPEN = np.uint32(1 << 31)  # marks contexts that may have longer ones worth keeping
_END = np.uint64(1)
_NO_ID = np.iinfo(np.int64).min
_ROLL = np.uint64(0x9E3779B97F4A7C15)
_REPLY = "block string, level long, bucket long, counts binary, followers binary, sizes binary, total long, distinct long, kept long, " \
         "left long, largest long, " \
         "frequent array<struct<context: long, size: long, followers: long, counts: binary, parents: binary>>"
_FREQUENT = pa.list_(pa.struct([("context", pa.int64()), ("size", pa.int64()), ("followers", pa.int64()),
                                ("counts", pa.binary()), ("parents", pa.binary())]))


def _planes(values: np.ndarray) -> np.ndarray:
    """All first bytes, then all second ones and so on, which compress better."""
    return np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T)


def _joined(planes: np.ndarray, kind: str) -> np.ndarray:
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _pack(values: np.ndarray, kind: str) -> bytes:
    """An array for a binary column."""
    data = _planes(values.astype(kind, copy=False)).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.zeros(0, dtype=kind)
    plain = pa.decompress(data[8:], size, codec="zstd", asbytes=True)
    return _joined(np.frombuffer(plain, np.uint8).reshape(np.dtype(kind).itemsize, -1), kind)


def _save(folder: str, block: str, **arrays: np.ndarray) -> None:
    """Store a block. A task that runs again stores the same content."""
    files, root = locate(folder)
    files.create_dir(f"{root}/{block}".rsplit("/", 1)[0], recursive=True)
    buffer = io.BytesIO()
    np.savez(buffer, **{f"{name} {a.dtype.str}": _planes(a) for name, a in arrays.items()})
    own = f"{root}/{block}.{TaskContext.get().taskAttemptId()}"
    with files.open_output_stream(own) as out:
        out.write(pa.compress(buffer.getvalue(), codec="zstd", asbytes=True))
    with files.open_output_stream(own + ".size") as out:
        out.write(str(buffer.tell()).encode())
    files.move(own, f"{root}/{block}")
    files.move(own + ".size", f"{root}/{block}.size")


def _load(folder: str, block: str) -> dict[str, np.ndarray]:
    files, root = locate(folder)
    with files.open_input_file(f"{root}/{block}.size") as size:
        length = int(size.read())
    with files.open_input_file(f"{root}/{block}") as data:
        stored = np.load(io.BytesIO(pa.decompress(data.read(), length, codec="zstd", asbytes=True)))
        return {name.split()[0]: _joined(stored[name], name.split()[1]) for name in stored.files}


def _latest(folder: str, block: str) -> int:
    """The last level after which a block's state was stored, or -1."""
    files, root = locate(folder)
    found = files.get_file_info(FileSelector(f"{root}/{block}"))
    return max([int(f.base_name) for f in found if f.base_name.isdigit()], default=-1)


class _Requests:
    """A block's distinct (context, next word) pairs of one context length.

    ``where`` gives each token its pair. Pairs are ordered by bucket, then context."""

    def __init__(self, context: np.ndarray, word: np.ndarray, spread: np.ndarray, buckets: int) -> None:
        # Frequent contexts are dealt out by next word, others stay together.
        deal = np.where(spread, mix64(context + word), mix64(context)) % np.uint64(buckets)
        order = np.lexsort((word, context, deal))
        context, word, deal = context[order], word[order], deal[order].astype(np.int64)
        new = np.ones(len(order), dtype=bool)
        new[1:] = (context[1:] != context[:-1]) | (word[1:] != word[:-1])
        self.where = np.empty(len(order), dtype=np.int64)
        self.where[order] = np.cumsum(new) - 1
        self.first = order[new]
        self.context, self.word = context[new], word[new]
        self.cuts = np.searchsorted(deal[new], np.arange(buckets + 1))

    def rows(self, block: str, level: int, train: np.ndarray, parent: np.ndarray,
             spread: np.ndarray) -> Iterator[pa.RecordBatch]:
        counts = np.bincount(self.where, train, minlength=len(self.first)).astype("<u4")
        logs = np.log(parent[self.first]).astype("<f4")
        wide = spread[self.first]
        for b, (a, z) in enumerate(zip(self.cuts[:-1], self.cuts[1:])):
            if z > a:
                new = np.ones(z - a, dtype=bool)
                new[1:] = self.context[a + 1:z] != self.context[a:z - 1]
                starts = np.flatnonzero(new)
                yield pa.RecordBatch.from_pylist([{
                    "bucket": b, "block": block, "level": level,
                    "contexts": _pack(self.context[a:z][new], "<u8"),
                    "lengths": _pack(np.diff(starts, append=z - a), "<u4"),
                    # Exact word counts need whole hashes; below a context half suffices.
                    "words": _pack(self.word[a:z] >> np.uint64(32 if level else 0), "<u4" if level else "<u8"),
                    "counts": _pack(counts[a:z], "<u4"), "parents": _pack(logs[a:z], "<f4"),
                    "wide": _pack(wide[a:z][new], "bool")}])


_REQUEST = ("bucket long, block string, level long, contexts binary, lengths binary, words binary, "
            "counts binary, parents binary, wide binary")


_RUN_REQUEST = ("bucket long, block string, steps long, contexts binary, words binary, counts binary, "
                "parents binary, before binary")
_RUN_REPLY = ("block string, bucket long, changed binary, steps binary, p binary, open binary, "
              "kept array<long>, left long, largest long")


class _Runs:
    """A block's open tokens with the words before their contexts, equal ones as one.

    ``before`` has a row per token, the nearest word first and 0 before the text."""

    def __init__(self, context: np.ndarray, word: np.ndarray, before: np.ndarray, buckets: int) -> None:
        content = mix64(context + mix64(word))
        for column in before.T:
            content = mix64(content * _ROLL + column)
        deal = mix64(context) % np.uint64(buckets)
        order = np.lexsort((content, deal))
        label = _labels(deal[order], content[order])
        self.where = np.empty(len(order), dtype=np.int64)
        self.where[order] = label
        self.first = order[np.flatnonzero(np.diff(label, prepend=-1))]
        self.cuts = np.searchsorted(deal[self.first], np.arange(buckets + 1, dtype=np.uint64))
        self.context, self.word, self.before = context, word, before

    def rows(self, block: str, train: np.ndarray, p: np.ndarray) -> Iterator[pa.RecordBatch]:
        counts = np.bincount(self.where, train, minlength=len(self.first)).astype("<u4")
        for b, (a, z) in enumerate(zip(self.cuts[:-1], self.cuts[1:])):
            if z > a:
                own = self.first[a:z]
                yield pa.RecordBatch.from_pylist([{
                    "bucket": b, "block": block, "steps": self.before.shape[1] + 1,
                    "contexts": _pack(self.context[own], "<u8"), "words": _pack(self.word[own], "<u4"),
                    "counts": _pack(counts[a:z], "<u4"), "parents": _pack(p[own], "<f8"),
                    "before": _pack(self.before[own].reshape(-1), "<u4")}])


def _labels(*columns: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the stretches of equal rows."""
    new = np.zeros(len(columns[0]), dtype=np.int64)
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.cumsum(new)


def _gains(total: np.ndarray, parent: np.ndarray, size, followers) -> np.ndarray:
    """What each next word adds to its context's divergence from the parent's
    distribution, in nats. Each occurrence is predicted from the others, so
    chance patterns don't count as evidence."""
    others = np.where(total > 1, total - 1 - DISCOUNT + DISCOUNT * followers * parent,
                      DISCOUNT * (followers - 1) * parent) / np.maximum(size - 1, 1)
    return total * np.log(np.maximum(others, 1e-30) / parent)


def _room(total: np.ndarray, p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The most each next word can add to the gain of any longer context."""
    best = 1 - DISCOUNT * (1 - p) / np.maximum(size - 1, 1)
    return np.where((total > 1) & (size > 1), total * np.log(np.maximum(best / p, 1)), 0)


def _judge(total: np.ndarray, parent: np.ndarray, own: np.ndarray,
           size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Test contexts by the counts of their next words, ``own`` being the context of each.

    Returns per context the different next words, whether it is kept and whether
    longer ones may be, and the probability of each next word."""
    followers = np.bincount(own, total > 0, minlength=len(size))
    kept = np.bincount(own, _gains(total, parent, size[own], followers[own]), minlength=len(size)) > EVIDENCE
    longer = (np.maximum(total - DISCOUNT, 0) + DISCOUNT * followers[own] * parent) / np.maximum(size[own], 1)
    p = np.where(kept[own], longer, parent)
    # Rounding of the parents calls for some slack.
    may_grow = np.bincount(own, _room(total, p, size[own]), minlength=len(size)) > 0.9 * EVIDENCE
    return followers, kept, may_grow, p


def _parts(context: np.ndarray, total: np.ndarray, parents: np.ndarray) -> list[dict]:
    """One bucket's share of the contexts that are dealt over all buckets."""
    order = np.argsort(context, kind="stable")
    context, total, parents = context[order], total[order], parents[order]
    starts = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(context) else []
    return [{"context": int(context[a:a + 1].view(np.int64)[0]), "size": int(total[a:z].sum()),
             "followers": int((total[a:z] > 0).sum()), "counts": total[a:z].astype("<u4").tobytes(),
             "parents": parents[a:z].astype("<f4").tobytes()}
            for a, z in zip(starts, [*starts[1:], len(context)])]


def _judge_frequent(answer: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts dealt over all buckets, in order, their followers or 0 if dropped, and sizes.

    Each holds one in SPREAD_SHARE training tokens or more, so their number is bounded."""
    parts = answer.select(F.inline("frequent"))
    whole = parts.groupBy("context").agg(F.sum("size").alias("whole_size"),
                                         F.sum("followers").alias("whole_followers"))

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [float(_gains(np.frombuffer(r["counts"], "<u4").astype(np.float64),
                                 np.exp(np.frombuffer(r["parents"], "<f4").astype(np.float64)),
                                 r["whole_size"], r["whole_followers"]).sum()) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("context"), batch.column("whole_followers"), batch.column("whole_size"),
                 pa.array(sums, pa.float64())], names=["context", "followers", "size", "gain"])

    rows = (parts.join(whole, "context").mapInArrow(gains, "context long, followers long, size long, gain double")
            .groupBy("context").agg(F.first("followers").alias("followers"), F.first("size").alias("size"),
                                     F.sum("gain").alias("gain")).collect())
    context = np.array([r["context"] for r in rows], dtype=np.int64).view(np.uint64)
    followers = np.array([r["followers"] if r["gain"] > EVIDENCE else 0 for r in rows], dtype="<u4")
    order = np.argsort(context)
    return context[order], followers[order], np.array([r["size"] for r in rows], dtype=np.float64)[order]


def _answer(key, table):
    """Add up one bucket's counts over all blocks and test its contexts."""
    rows = table.to_pylist()
    lengths = [_unpack(r["lengths"], "<u4").astype(np.int64) for r in rows]
    context = np.concatenate([np.repeat(_unpack(r["contexts"], "<u8"), n) for r, n in zip(rows, lengths)])
    word = np.concatenate([_unpack(r["words"], "<u4" if r["level"] else "<u8") for r in rows])
    counts = np.concatenate([_unpack(r["counts"], "<u4") for r in rows])
    parents = np.concatenate([_unpack(r["parents"], "<f4") for r in rows]).astype(np.float64)
    wide = np.concatenate([np.repeat(_unpack(r["wide"], "bool"), n) for r, n in zip(rows, lengths)])
    _, first, pair = np.unique(mix64(context) + mix64(word.astype(np.uint64) * _ROLL),
                               return_index=True, return_inverse=True)
    total = np.bincount(pair, counts)
    _, node = np.unique(context, return_inverse=True)
    size = np.bincount(node, counts)
    own = node[first]
    followers, good, may_grow, _ = _judge(total, np.exp(parents[first]), own, size)
    kept = np.where(wide, 0, np.where(good, followers, 0)[node]).astype("<u4")
    reply = kept | np.where(wide | may_grow[node], _OPEN, np.uint32(0))
    shared = first[wide[first]] if rows[0]["level"] else first[:0]
    out, at = [], 0
    for r, n in zip(rows, lengths):
        z = at + int(n.sum())
        out.append({"block": r["block"], "level": r["level"], "bucket": r["bucket"],
                    "counts": _pack(total[pair[at:z]], "<u4"),
                    "followers": _pack(reply[at:z], "<u4"),
                    "sizes": _pack(size[node[at:z]], "<u4"), "total": 0, "distinct": 0, "kept": 0,
                    "left": int(np.count_nonzero(reply[at:z] & _OPEN)), "largest": 0, "frequent": []})
        at = z
    out[0] |= {"total": int(total.sum()), "distinct": int((total > 0).sum()),
               "kept": int(np.count_nonzero(kept)), "largest": int(size.max()), "frequent": _parts(context[shared], total[pair[shared]], parents[shared])}
    return pa.Table.from_pylist(out, schema=pa.schema([
        ("block", pa.string()), ("level", pa.int64()), ("bucket", pa.int64()), ("counts", pa.binary()),
        ("followers", pa.binary()), ("sizes", pa.binary()), ("total", pa.int64()), ("distinct", pa.int64()),
        ("kept", pa.int64()), ("left", pa.int64()), ("largest", pa.int64()), ("frequent", _FREQUENT)]))


def _grow(context: np.ndarray, word: np.ndarray, counts: np.ndarray, p: np.ndarray, before: np.ndarray):
    """Test contexts, then the longer ones that ``before`` gives, as long as they may grow.

    Returns the changed probabilities as (row, step, p) in order of steps, the
    rows still open, the steps at which a context was kept, and the occurrences
    of the most frequent open context. A longer context that occurs wherever the
    shorter one does is only tested again if that one was kept."""
    p, changes, steps = p.copy(), [], []
    rows = np.lexsort((word, context))  # those of one context stay side by side
    node, due = _labels(context[rows]), np.ones(len(rows), dtype=bool)
    for step in range(before.shape[1] + 1):
        if step and len(rows):
            node = _labels(node)
            earlier = before[rows, step - 1]
            start = np.flatnonzero(np.diff(node, prepend=-1))
            inside = earlier > 0
            due |= (np.bincount(node, ~inside | (earlier != earlier[start][node])) > 0)[node]
            at = np.flatnonzero(due & inside)
            order = at[np.lexsort((word[rows[at]], earlier[at], node[at]))]
            # Rows of a context change places among themselves; those at the start of a text leave.
            at = np.flatnonzero(due)
            order = np.concatenate([order, at[~inside[at]]])
            order = order[np.argsort(node[order], kind="stable")]
            part = np.zeros(len(rows), dtype=np.uint32)
            part[at], rows[at], inside[at] = earlier[order], rows[order], inside[order]
            node = _labels(node, part)
            rows, node, due = rows[inside], node[inside], due[inside]
        tested = np.flatnonzero(due)
        if not len(tested):
            continue
        row, own = rows[tested], _labels(node[tested])
        pair = _labels(own, word[row])
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        _, kept, may_grow, new = _judge(np.bincount(pair, counts[row]), p[row[first]], own[first],
                                        np.bincount(own, counts[row]))
        hit = kept[own]
        if hit.any():
            steps.append(step)
            p[row[hit]] = new[pair[hit]]
            changes.append((row[hit], np.full(int(hit.sum()), step), p[row[hit]]))
        due[tested] = hit
        left = np.ones(len(rows), dtype=bool)
        left[tested] = may_grow[own]
        rows, node, due = rows[left], node[left], due[left]
    changed = [np.concatenate(c) for c in zip(*changes)] if changes else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return changed, rows, steps, int(np.bincount(_labels(node), counts[rows]).max()) if len(rows) else 0


def _answer_runs(key, table):
    """Test one bucket's contexts over several lengths."""
    rows = table.to_pylist()
    joined = lambda c, kind: np.concatenate([_unpack(r[c], kind) for r in rows])
    sizes = [len(_unpack(r["contexts"], "<u8")) for r in rows]
    context = joined("contexts", "<u8")
    (changed, step, p), open_rows, kept, largest = _grow(
        context, joined("words", "<u4"), joined("counts", "<u4"), joined("parents", "<f8"),
        joined("before", "<u4").reshape(len(context), rows[0]["steps"] - 1))
    order = np.argsort(changed, kind="stable")
    changed, step, p = changed[order], step[order], p[order]
    is_open = np.zeros(len(context), dtype=bool)
    is_open[open_rows] = True
    out, at = [], 0
    for r, n in zip(rows, sizes):
        z = at + n
        i, j = np.searchsorted(changed, [at, z])
        out.append({"block": r["block"], "bucket": r["bucket"], "changed": _pack(changed[i:j] - at, "<u4"),
                    "steps": _pack(step[i:j], "<u2"), "p": _pack(p[i:j], "<f8"), "open": _pack(is_open[at:z], "bool"), "kept": [], "left": int(is_open[at:z].sum()), "largest": largest})
        at = z
    out[0]["kept"] = kept
    return pa.Table.from_pylist(out, schema=pa.schema([
        ("block", pa.string()), ("bucket", pa.int64()), *[(c, pa.binary()) for c in ("changed", "steps", "p", "open")],
        ("kept", pa.list_(pa.int64())), ("left", pa.int64()), ("largest", pa.int64())]))


class _Block:
    """A block's documents with their scores so far, and its open tokens: those
    whose contexts may still grow. ``at`` gives their places in the block."""

    def __init__(self, text: dict[str, np.ndarray], buckets: int, spread_count: int) -> None:
        self.bounds, self.doc_id, self.held_out = text["bounds"], text["doc_id"], text["held_out"]
        self.index = text["index"]
        self.word = text["words"][self.index]
        self.buckets, self.spread_count = buckets, spread_count
        self.at = np.arange(len(self.word))
        self.context = np.zeros(len(self.word), dtype=np.uint64)
        self.p = np.ones(len(self.word))
        self.spread = np.ones(len(self.word), dtype=bool)
        self.most = np.zeros(len(self.word))  # how often the context occurred at most

    def stored(self) -> dict[str, np.ndarray]:
        """What ``resume`` needs. After level 0 the frequencies of the block's words do."""
        if self.level == 0:
            return {"frequency": self.frequency}
        return {"level": np.array([self.level]), "gaps": np.diff(self.at, prepend=0).astype("<u4"),
                "p": self.p.astype("<f4"), "most": self.most.astype("<u4"), **self.sums}

    def resume(self, frequency: np.ndarray, state: dict[str, np.ndarray], tokens: int, words: int) -> None:
        if not state:
            return self._begin(frequency, tokens, words)
        self.frequency, self.level = frequency, int(state["level"][0])
        self.at = np.cumsum(state["gaps"], dtype=np.int64)
        self.p, self.most = state["p"].astype(np.float64), state["most"].astype(np.float64)
        self.sums = {c: state[c] for c in ("known", "base", "score")}
        self.context = np.zeros(len(self.at), dtype=np.uint64)
        for k in range(self.level + 1):
            self.context = self._longer(self.context, k)
        self.spread = self.most >= self._spread_from(tokens)

    def _longer(self, context: np.ndarray, level: int) -> np.ndarray:
        """Contexts of ``level`` words with the word before them in front."""
        return mix64(context * _ROLL + self.word[self.at - level - 1] + np.uint64(level))

    def _spread_from(self, tokens: int) -> int:
        return max(self.spread_count, tokens // SPREAD_SHARE)

    def _requests(self) -> _Requests:
        return _Requests(self.context, self.word[self.at], self.spread, self.buckets)

    def _doc(self) -> np.ndarray:
        return np.searchsorted(self.bounds, self.at, side="right") - 1

    def _runs(self, steps: int) -> _Runs:
        before = np.zeros((len(self.at), steps - 1), dtype="<u4")
        start = self.bounds[self._doc()]
        for k in range(steps - 1):
            place = self.at - self.level - 2 - k
            # The lower half of a word's hash is never 0.
            before[:, k] = np.where(place >= start, self.word[np.maximum(place, 0)] & np.uint64(0xFFFFFFFF), 0)
        return _Runs(self.context, self.word[self.at], before, self.buckets)

    def rows(self, block: str, level: int, steps: int = 1) -> Iterator[pa.RecordBatch]:
        """Requests for the counts of all open tokens, or for tests of ``steps`` lengths."""
        train = (~self.held_out[self._doc()]).astype(np.float64)
        if steps > 1:
            return self._runs(steps).rows(block, train, self.p)
        return self._requests().rows(block, level, train, self.p, self.spread)

    def advance_by(self, steps: int, whole: int, replies: list[dict]) -> None:
        """Take in the replies for ``steps`` lengths, of which the first ``whole`` count."""
        runs = self._runs(steps)
        p = self.p[runs.first]
        is_open = np.zeros(len(p), dtype=bool)
        for r in replies:
            a, z = runs.cuts[r["bucket"]:r["bucket"] + 2]
            is_open[a:z] = _unpack(r["open"], "bool")
            counts = _unpack(r["steps"], "<u2") < whole
            # Later lengths come last and replace earlier ones.
            p[a + _unpack(r["changed"], "<u4")[counts].astype(np.int64)] = _unpack(r["p"], "<f8")[counts]
        p = p[runs.where]
        self.sums["score"] = self.sums["score"] + np.bincount(
            self._doc(), np.log10(p / self.p), minlength=len(self.doc_id))
        last = self.level + steps
        left = np.flatnonzero(is_open[runs.where] & (self.at - self.bounds[self._doc()] > last))
        self.at, self.p, self.most, self.spread = self.at[left], p[left], self.most[left], self.spread[left]
        self.context = self.context[left]
        for k in range(self.level + 1, last + 1):
            self.context = self._longer(self.context, k)
        self.level = last

    def advance(self, level: int, replies: list[dict], tokens: int, words: int,
                frequent: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        """Take in the replies of ``level`` and prepare the next one."""
        replies = sorted(replies, key=lambda r: r["bucket"])
        where = self._requests().where
        count, kept, size = (np.concatenate([_unpack(r[c], "<u4") for r in replies])[where]
                             for c in ("counts", "followers", "sizes"))
        if level == 0:
            frequency = np.zeros(int(self.index.max()) + 1, dtype="<u4")
            frequency[self.index] = count
            return self._begin(frequency, tokens, words)
        followers, size = kept & ~_OPEN, np.maximum(size, 1).astype(np.float64)
        shared = np.flatnonzero(self.spread)
        if len(shared):
            found = np.searchsorted(frequent[0], self.context[shared])
            followers[shared], size[shared] = frequent[1][found], np.maximum(frequent[2][found], 1)
        longer = (np.maximum(count - DISCOUNT, 0) + DISCOUNT * followers * self.p) / size
        p = np.where(followers > 0, longer, self.p)
        self.sums["score"] = self.sums["score"] + np.bincount(
            self._doc(), np.log10(p / self.p), minlength=len(self.doc_id))
        self.p = p
        self._narrow(level, count, (kept & _OPEN) > 0, tokens)

    def _begin(self, frequency: np.ndarray, tokens: int, words: int) -> None:
        """Start from word frequencies alone."""
        self.frequency = frequency
        count = frequency[self.index].astype(np.float64)
        self.p = (count + 1) / (tokens + words + 1)
        base = np.add.reduceat(np.log10(self.p), self.bounds[:-1])
        self.sums = {"known": np.add.reduceat((count > 0).astype(np.int64), self.bounds[:-1]),
                     "base": base, "score": base}
        self._narrow(0, count, np.ones(len(count), dtype=bool), tokens)

    def _narrow(self, level: int, count: np.ndarray, may_grow: np.ndarray, tokens: int) -> None:
        """Keep the tokens whose next longer context may matter.

        That context occurred as often as the n-gram of this level that ends
        before the token. If that wasn't counted, the longest one that was and
        the context's first word give a bound."""
        follows = np.flatnonzero(self.at[1:] == self.at[:-1] + 1) + 1
        self.most[follows] = count[follows - 1]
        inside = np.flatnonzero(may_grow & (self.at - self.bounds[self._doc()] > level))
        self.most[inside] = np.minimum(self.most[inside], self.frequency[self.index[self.at[inside] - level - 1]])
        left = inside[self.most[inside] >= 2]
        self.level, self.at, self.p, self.most = level, self.at[left], self.p[left], self.most[left]
        self.context = self._longer(self.context[left], level)
        self.spread = self.most >= self._spread_from(tokens)


def score_documents(docs: DataFrame, held_out: Column, longest_context: int | None = None,
                    spread_count: int = SPREAD_COUNT) -> DataFrame:
    """Log10 probability of each text of ``docs`` (doc_id, text).

    The model learns from the rows for which ``held_out`` is false. Texts are
    lower-cased in A-Z and divided by ASCII white space; an end token follows
    and counts like a word. Returns one row per input row: doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (smoothed word frequencies alone) and score. Contexts grow until none of a
    length is kept, or up to ``longest_context`` words.

    NULL and blank texts consist of the end token. Repeated rows count as
    often as they occur. NULL in ``held_out`` means false. Without training
    rows every token has probability 1. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    folder = run_root(spark, "suffix-model")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(4, -(-chars // BUCKET_CHARS))

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for part in text_slices(batch, limit=BLOCK_BYTES):
                words, bounds = split_words(part.column("text"))
                hashed = np.insert(mix64(hash_words(words)) | np.uint64(2), bounds[1:], _END)
                distinct, index, often = np.unique(hashed, return_inverse=True, return_counts=True)
                order = np.argsort(-often, kind="stable")  # small numbers for frequent words take less space
                data = {"bounds": bounds + np.arange(len(bounds)), "words": distinct[order],
                        "index": np.argsort(order).astype("<u4")[index],
                        "doc_id": part.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False),
                        "held_out": part.column("held_out").to_numpy(zero_copy_only=False)}
                name = f"{TaskContext.get().partitionId()}-{number}"
                number += 1
                _save(folder, f"{name}/text", **data)
                yield from _Block(data, buckets, spread_count).rows(name, 0)

    def restore(name: str, number: int, tokens: int, words: int) -> _Block:
        """A block after an exchange, or before all for -1."""
        block = _Block(_load(folder, f"{name}/text"), buckets, spread_count)
        if number >= 0:
            block.resume(_load(folder, f"{name}/0")["frequency"],
                         _load(folder, f"{name}/{number}") if number else {}, tokens, words)
        return block

    def take_in(number: int, level: int, steps: int, whole: int, tokens: int, words: int, common):
        """How a block takes in the replies of an exchange that ended at ``level``."""
        def advanced(name: str, replies: list[dict]) -> _Block:
            block = restore(name, number - 1, tokens, words)
            if steps > 1:
                block.advance_by(steps, whole, replies)
            else:
                block.advance(level, replies, tokens, words, common)
            return block
        return advanced

    def ask(advanced, number: int, level: int, steps: int, schema: pa.Schema):
        def request(key, table):
            name = key[0].as_py()
            block = advanced(name, table.to_pylist())
            _save(folder, f"{name}/{number}", **block.stored())
            if number > 2:
                forget(folder, f"{name}/{number - 2}")  # served the exchange before, which is complete
            return pa.Table.from_batches(block.rows(name, level + 1, steps), schema=schema)
        return request

    single = pa.schema([("bucket", pa.int64()), ("block", pa.string()), ("level", pa.int64()),
                        *[(c, pa.binary()) for c in ("contexts", "lengths", "words", "counts", "parents", "wide")]])
    several = pa.schema([("bucket", pa.int64()), ("block", pa.string()), ("steps", pa.int64()),
                         *[(c, pa.binary()) for c in ("contexts", "words", "counts", "parents", "before")]])
    asked, level, steps = docs.mapInArrow(start, _REQUEST), 0, 1
    with shuffles_released(spark):
        for number in count():
            path = f"{folder}/replies-{number}"
            reply, schema = (_answer_runs, _RUN_REPLY) if steps > 1 else (_answer, _REPLY)
            asked.groupBy("bucket").applyInArrow(reply, schema).write.parquet(path)
            if number > 1:
                forget(folder, f"replies-{number - 1}")  # the first ones name all blocks and stay
            answer = spark.read.schema(schema).parquet(path)
            common, whole = None, steps
            if steps > 1:
                left, largest, kept = answer.agg(F.sum("left"), F.max("largest"),
                                                 F.array_distinct(F.flatten(F.collect_set("kept")))).first()
                whole = next(k for k in count() if k not in kept)
                ended = whole < steps
            else:
                total, distinct, kept, left, largest = answer.agg(
                    *[F.sum(c) for c in ("total", "distinct", "kept", "left")], F.max("largest")).first()
                if level == 0:
                    tokens, words, blocks = total or 0, distinct or 0, answer
                common = _judge_frequent(answer)
                largest = max(largest or 0, int(common[2].max(initial=0)))
                ended = level > 0 and not kept and not common[1].any()
            advanced = take_in(number, level, steps, whole, tokens, words, common)
            if ended or level == longest_context:
                break
            # The words sent along take up less than the texts.
            steps = min(MOST_STEPS, max(chars, 1 << 26) // (8 * max(left or 0, 1)), GROUP_WORDS // max(largest, 1))
            if longest_context is not None:
                steps = min(steps, longest_context - level)
            if level == 0 or steps < LEAST_STEPS:
                steps = 1
            asked = answer.drop("frequent").groupBy("block").applyInArrow(
                ask(advanced, number, level, steps, several if steps > 1 else single),
                _RUN_REQUEST if steps > 1 else _REQUEST)
            level += steps

    def finish(key, table):
        rows, name = [r for r in table.to_pylist() if r["bucket"] is not None], key[0].as_py()
        block = advanced(name, rows) if rows else restore(name, _latest(folder, name), tokens, words)
        ids, sums = block.doc_id, block.sums
        return pa.table({"doc_id": pa.array(ids, mask=ids == _NO_ID),
                         "held_out": pa.array(block.held_out),
                         "n_tokens": pa.array(np.diff(block.bounds)),
                         "n_known": pa.array(sums["known"]),
                         "train_tokens": pa.array(np.full(len(ids), tokens)),
                         "base_score": pa.array(sums["base"]),
                         "score": pa.array(sums["score"])})

    replies = answer.drop("frequent").unionByName(blocks.select("block").distinct(), allowMissingColumns=True)
    return replies.groupBy("block").applyInArrow(
        finish, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")
