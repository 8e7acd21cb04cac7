"""SentencePiece encoding and decoding as a weighted transducer.

A model is compiled into one machine of numbered states with arcs per character.
From the first state, each piece has a path that ends in a state which puts out
its id, at the piece's negated score. The normaliser is composed into the arcs: a
piece's U+2581 is read from a blank. Characters without a piece take the byte
fallback, a path that puts out their bytes. Composing the machine with a text gives
a lattice whose cheapest path, in the tropical semiring, spells the ids.

For merge-based models a piece may only follow another if merging the two
pieces' characters in the model's order leaves exactly these two pieces. That
leaves one path, the model's own segmentation.

Texts fall into chunks at blanks and line ends, and chunks into parts wherever
two neighbouring characters occur in no piece, so no piece is cut. The distinct
parts of a batch go through the lattice together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.arrow_text import binary_column, spread, text_slices

BLANK = "\u2581"
LATTICE_CELLS = 2_000_000  # bounds the memory of one lattice, but for a single longer part
CACHE_CHUNKS = 600_000
_models: dict[str, "PieceTransducer"] = {}


def transducer(path: str) -> "PieceTransducer":
    """The process-wide transducer of a model file."""
    if path not in _models:
        _models[path] = PieceTransducer(path)
    return _models[path]


class PieceTransducer:
    """A compiled SentencePiece model with byte fallback."""

    def __init__(self, path: str) -> None:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        ids = range(self.size)
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64)
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                   or model.is_unused(i)}
        self.pieces = {model.id_to_piece(i): i for i in ids if i not in special}
        self.text = [b""] * self.size
        for piece, i in self.pieces.items():
            self.text[i] = piece.replace(BLANK, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.text[i] = bytes([b])
        self.cost = np.array([-model.get_score(i) for i in ids])
        if any(re.search(f"[^{BLANK}]{BLANK}|\n.|.\n", p, re.S) for p in self.pieces):
            raise ValueError("the model has pieces that cross blanks or lines")

        # Ranks of characters precede those of all merges.
        self.rank = np.where([len(self.text[i].decode(errors="replace")) > 1 for i in ids], self.cost, -1.0)
        merges = {(self.pieces[p[:k]], self.pieces[p[k:]]): i for p, i in self.pieces.items()
                  for k in range(1, len(p)) if p[:k] in self.pieces and p[k:] in self.pieces}
        keys = np.array([a * self.size + b for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.merge_keys, self.merge_ids = keys[order], np.array(list(merges.values()))[order]
        self.left, self.right = np.full(self.size, -1), np.full(self.size, -1)
        self.reachable = np.zeros(self.size, dtype=bool)
        for piece, i in self.pieces.items():
            self._derive(piece, i, merges)
        self._compile()
        self._reset()

    def _compile(self) -> None:
        """Number the states and sort the arcs by state and character."""
        arcs: dict[int, int] = {}
        output, inner = [-1], set()
        for piece, i in self.pieces.items():
            codes, state = [ord(c) for c in piece.replace(BLANK, " ")], 0
            inner.update(_arc(a, b) for a, b in zip(codes, codes[1:]))
            for code in codes:
                state = arcs.setdefault(_arc(state, code), len(output))
                if state == len(output):
                    output.append(-1)
            output[state] = i if self.reachable[i] else -1
        self.output = np.array(output)
        self.arcs = np.array(sorted(arcs), dtype=np.int64)
        self.targets = np.array([arcs[a] for a in self.arcs.tolist()])
        self.inner = np.array(sorted(inner), dtype=np.int64)  # neighbours within pieces

    def _follow(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The states that the arcs lead to, or -1 where there is none."""
        arc = _arc(state, code)
        at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
        return np.where(self.arcs[at] == arc, self.targets[at], -1)

    def _derive(self, piece: str, i: int, merges: dict) -> None:
        """Record the last merge that builds a piece from its characters."""
        parts = [self.pieces.get(c, -1) for c in piece]
        last = None
        while len(parts) > 1:
            found = [(self.cost[merges[pair]], k) for k, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
            if not found:
                return
            k = min(found)[1]
            last = parts[k:k + 2]
            parts[k:k + 2] = [merges[tuple(last)]]
        self.reachable[i] = parts == [i]
        if last and parts == [i]:
            self.left[i], self.right[i] = last

    def _reset(self) -> None:
        self.known: dict[str, int] = {}
        self.met: dict[tuple[int, int], bool] = {}
        self.lengths = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces ``a`` and ``b`` side by side.

        Undoes the merges that built the two pieces, latest first. If the
        parts at their border could have merged before that, they would have.
        """
        fits = np.ones(len(a), dtype=bool)
        live = np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), np.inf)
        tie = np.zeros(len(a), dtype=bool)
        while len(live):
            x, y = a[live], b[live]
            key = x * self.size + y
            at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
            rank = np.where(self.merge_keys[at] == key, self.rank[self.merge_ids[at]], np.inf)
            clash = (rank < limit[live]) | (rank == limit[live]) & tie[live] & np.isfinite(rank)
            fits[live[clash]] = False
            live, x, y = live[~clash], x[~clash], y[~clash]
            later = self.rank[x] > self.rank[y]
            latest = np.where(later, self.rank[x], self.rank[y])
            a[live] = np.where(later, self.right[x], x)
            b[live] = np.where(later, y, self.left[y])
            limit[live], tie[live] = latest, ~later
            live = live[latest >= 0]
        return fits

    def _fits_again(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Like ``_fits``, for the few pieces at a time of a very long part,
        which meet again and again."""
        pairs = list(zip(a.tolist(), b.tolist()))
        if any(p not in self.met for p in pairs):
            self.met.update(zip(pairs, self._fits(a, b).tolist()))
        return np.array([self.met[p] for p in pairs], dtype=bool)

    def _encode_chunks(self, chunks: list[str]) -> list[np.ndarray]:
        """Ids of every chunk."""
        text = "".join(chunks)
        codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.int64)
        ends = np.cumsum([len(c) for c in chunks])
        pairs = _arc(codes[:-1], codes[1:])
        at = np.minimum(np.searchsorted(self.inner, pairs), len(self.inner) - 1)
        cuts = np.union1d(np.flatnonzero(self.inner[at] != pairs) + 1, np.concatenate([[0], ends]))
        parts = [text[a:z] for a, z in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        distinct = list(dict.fromkeys(parts))
        ids = dict(zip(distinct, self._paths(distinct)))
        last = np.searchsorted(cuts, ends).tolist()
        return [np.concatenate([ids[p] for p in parts[a:z]]) for a, z in zip([0, *last[:-1]], last)]

    def _paths(self, parts: list[str]) -> list[np.ndarray]:
        """Ids on the cheapest path of every part."""
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(parts)
        sizes = np.array([len(p) for p in parts])
        by_length = np.argsort(sizes, kind="stable")
        start = 0
        while start < len(parts):
            # Parts are sorted, so the last one of a group sets its width.
            cells = sizes[by_length[start:]] * np.arange(1, len(parts) - start + 1)
            stop = start + max(1, int(np.searchsorted(cells, LATTICE_CELLS, side="right")))
            group = by_length[start:stop].tolist()
            for i, ids in zip(group, self._lattice([parts[i] for i in group])):
                out[i] = ids
            start = stop
        return out

    def _lattice(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids on the cheapest path of every text, all read side by side."""
        length = np.array([len(t) for t in texts])
        width = int(length.max())
        codes = np.zeros((len(texts), width), dtype=np.int64)
        codes[np.arange(width) < length[:, None]] = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")
        cost = np.full((len(texts), width + 1), np.inf)
        last = np.full((len(texts), width + 1), -1)
        back = np.zeros((len(texts), width + 1), dtype=np.int64)
        cost[:, 0] = 0
        fits = self._fits if len(texts) > 4 else self._fits_again
        for i in range(width):
            rows = np.flatnonzero((length > i) & np.isfinite(cost[:, i]))
            state = np.zeros(len(rows), dtype=np.int64)
            for end in range(i + 1, width + 1):
                state = self._follow(state, codes[rows, end - 1])
                piece = np.where(state >= 0, self.output[state], -1)
                if end == i + 1:  # byte fallback
                    lone = rows[piece < 0]
                    cost[lone, end], last[lone, end], back[lone, end] = cost[lone, i], -1, i
                hit = np.flatnonzero(piece >= 0)
                hit = hit[fits(last[rows[hit], i], piece[hit])]
                total = cost[rows[hit], i] + self.cost[piece[hit]]
                better = total < cost[rows[hit], end]
                hit, total = hit[better], total[better]
                cost[rows[hit], end], last[rows[hit], end], back[rows[hit], end] = total, piece[hit], i
                going = (state >= 0) & (length[rows] > end)
                rows, state = rows[going], state[going]
                if not len(rows):
                    break
        for r, text in enumerate(texts):
            ids, end = [], len(text)
            while end:
                start, piece = int(back[r, end]), int(last[r, end])
                if piece >= 0:
                    ids.append(piece)
                else:
                    ids.extend(self.byte_ids[b] for b in reversed(text[start:end].encode()))
                end = start
            yield np.array(ids[::-1], dtype=np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets of the texts in it."""
        if len(self.known) > CACHE_CHUNKS:
            self._reset()
        chunks, bounds = _chunks(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        missing = [c for c in distinct if c not in self.known]
        if missing:
            ids = self._encode_chunks(missing)
            self.known.update(zip(missing, range(len(self.lengths), len(self.lengths) + len(missing))))
            self.lengths = np.concatenate([self.lengths, [len(x) for x in ids]]).astype(np.int64)
            self.ids = np.concatenate([self.ids, *ids])
        place = np.array([self.known[c] for c in distinct], dtype=np.int64)[coded.indices.to_numpy()]
        lengths = self.lengths[place]
        starts = np.cumsum(self.lengths) - self.lengths
        flat = self.ids[spread(starts[place], lengths)]
        return flat, np.concatenate([[0], np.cumsum(lengths)])[bounds].astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts spelled by ids, without the blank put in front."""
        if not hasattr(self, "bytes"):
            self.bytes = np.frombuffer(b"".join(self.text), dtype=np.uint8)
            self.byte_counts = np.array([len(t) for t in self.text])
            self.byte_starts = np.cumsum(self.byte_counts) - self.byte_counts
        counts = self.byte_counts[ids]
        data = self.bytes[spread(self.byte_starts[ids], counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])[offsets].astype(np.int64)
        texts = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
        return pc.replace_substring_regex(texts, r"\A ", "")


def _arc(state, code):
    """One number for a state, or a character, and the character after it."""
    return state * 0x110000 + code


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Chunks of all texts, and the chunk offsets of the texts.

    A blank is put in front of every text that isn't empty. Chunks begin with
    each run of blanks, and line feeds stand alone.
    """
    wide = lambda x: pa.scalar(x, type=pa.large_string())
    texts = pc.replace_substring(texts, BLANK, " ")  # the model takes both for the same
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), wide(""),
                       pc.binary_join_element_wise(wide(" "), texts, wide("")))
    _, offsets, data = pa.concat_arrays([texts, pa.array([], type=pa.large_string())]).buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[:len(texts) + 1]
    text = np.frombuffer(data or b"", dtype=np.uint8)[:ends[-1]]
    cut = np.zeros(len(text) + 1, dtype=bool)
    cut[:-1] = text == 32
    cut[1:-1] &= text[:-1] != 32
    feeds = np.flatnonzero(text == 10)
    cut[feeds] = cut[feeds + 1] = cut[ends] = True
    borders = np.flatnonzero(cut)
    return (pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders), pa.py_buffer(text)),
            np.searchsorted(borders, ends))


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) with a SentencePiece model and decode the
    ids again.

    Returns one row per input row: doc_id, ids (unsigned 32-bit little-endian),
    n_pieces and decoded. NULL texts count as empty, and an empty text has no
    pieces. Byte pieces stand for characters without a piece, so decoding
    restores every text, but for U+2581, which the model takes for a blank.
    Repeated rows and NULL ids are encoded like any other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model)
        for batch in batches:
            for part in text_slices(batch):
                ids, offsets = machine.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), binary_column(ids.astype("<u4"), offsets),
                     pa.array(np.diff(offsets)), machine.decode(ids, offsets)],
                    names=["doc_id", "ids", "n_pieces", "decoded"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, ids binary, n_pieces long, decoded string"))
