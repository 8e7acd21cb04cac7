"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Candidates come from a pigeonhole argument that loses no pair. Two sets that
reach the similarity differ in few shingles, at most D. Each document's
shingles are dealt by hash into somewhat more than D segments; at least one
segment is then equal in both documents, so documents that share no segment
cannot link. D depends on set size, so documents use the segments of their own
size class and of the class below.

Documents connected by shared segments form groups, which signature trees
join exactly: a tree's nodes hold the size range and the OR of the token
bitmaps below them, and the traversal of two trees drops node pairs whose
largest possible overlap is too small, as well as those already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.arrow_text import binary_column, hash_words, mix64, spread, split_words, text_slices
from frostline.llm.components import LocalUnion, connected_components
from frostline.session import shared_dir

CHUNK_SHINGLES = 3 << 20
_ROLL = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 1 << 24  # bits of the table of wanted documents


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted, and the texts' offsets.

    A text with fewer words than a shingle has its whole word sequence as its
    only one; a text without words has none.
    """
    tokens, bounds = split_words(texts)
    hashed = mix64(hash_words(tokens))
    count = np.diff(bounds)
    n = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    first = spread(bounds[:-1], n)
    length = np.repeat(np.minimum(count, words), n)
    value = np.zeros(len(first), dtype=np.uint64)
    short = length < words
    for k in range(words):
        at = np.minimum(first + k, max(len(hashed) - 1, 0))
        value *= _ROLL
        value += np.where(short & (length <= k), np.uint64(0), hashed[at]) if short.any() else hashed[at]
    value = mix64(value)
    owner = np.repeat(np.arange(len(n)), n)
    order = np.argsort(value)
    order = order[np.argsort(owner[order].astype(np.uint32), kind="stable")]
    value, owner = value[order], owner[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    sizes = np.bincount(owner[new], minlength=len(n))
    return value[new], np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _digests(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit value per set; equal sets have equal values."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(values), dtype=np.uint64)])
    return (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


class SizeClasses:
    """Size classes of sets and how many shingles linked sets can differ in."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.starts = [1]

    def of(self, sizes: np.ndarray) -> np.ndarray:
        while len(sizes) and self.starts[-1] <= sizes.max():
            self.starts.append(self.starts[-1] * 100 // self.percent + 1)
        return np.searchsorted(np.array(self.starts), sizes, side="right") - 1

    def differences(self, classes: np.ndarray) -> np.ndarray:
        """Most differing shingles of a linked pair whose smaller set is in
        the class: |a - b| + |b - a| <= (1 - t) / (1 + t) * (|a| + |b|)."""
        self.of(np.array([self.starts[-1]]))
        largest = np.array(self.starts)[classes + 1] - 1
        partner = largest * 100 // self.percent
        return (largest + partner) * (100 - self.percent) // (100 + self.percent)


def _segment_keys(values, bounds, classes: SizeClasses) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all segments, and the set each belongs to."""
    sizes = np.diff(bounds)
    own_class = classes.of(np.maximum(sizes, 1))
    keys, owners = [], []
    for below in (0, 1):
        scheme = own_class - below
        use = np.flatnonzero((sizes > 0) & (scheme >= 0))
        differ = classes.differences(scheme[use])
        use, differ = use[differ > 0], differ[differ > 0]  # else only equal sets link
        if not len(use):
            continue
        segments = differ + 2 + differ // 25
        base = np.cumsum(segments) - segments
        items = spread(bounds[:-1][use], sizes[use])
        value = mix64(values[items] ^ _ROLL)
        per_item = np.repeat(np.arange(len(use)), sizes[use])
        segment = ((value >> np.uint64(32)) * segments[per_item].astype(np.uint64)
                   >> np.uint64(32)).astype(np.int64)
        content = np.zeros(int(segments.sum()), dtype=np.uint64)
        np.add.at(content, base[per_item] + segment, value)
        owner = np.repeat(np.arange(len(use)), segments)
        number = np.arange(len(content)) - base[owner]
        filled = content != 0
        # Enough filled segments guarantee an equal filled one; otherwise the
        # empty segments count as well.
        scarce = np.bincount(owner[filled], minlength=len(use)) <= differ
        emit = filled | scarce[owner]
        tag = (scheme[use][owner] * 1_000_003 + number).astype(np.uint64)
        keys.append(mix64(content + mix64(tag + _ROLL))[emit])
        owners.append(use[owner][emit])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


class SignatureTree:
    """A binary tree over sets, neighbours in signature order side by side."""

    def __init__(self, sets: list[np.ndarray], members: list[int], bits: int) -> None:
        self.sets = sets
        mask = np.uint64(bits - 1)
        leaves = []
        for m in sorted(members, key=lambda m: (int(sets[m][0]), len(sets[m]))):
            field = np.zeros(bits, dtype=np.uint8)
            field[(sets[m] & mask).astype(np.int64)] = 1
            bitmap = int.from_bytes(np.packbits(field).tobytes(), "big")
            size = len(sets[m])
            leaves.append(_Node(bitmap, size, size, size - bitmap.bit_count(), m))
        while len(leaves) > 1:
            leaves = [_Node.over(*leaves[i:i + 2]) if i + 1 < len(leaves) else leaves[i]
                      for i in range(0, len(leaves), 2)]
        self.root = leaves[0]


class _Node:
    """``extra`` bounds how many tokens of one set share bits with others."""

    __slots__ = ("bitmap", "least", "most", "extra", "member", "left", "right", "one")

    def __init__(self, bitmap, least, most, extra, member, left=None, right=None) -> None:
        self.bitmap, self.least, self.most, self.extra = bitmap, least, most, extra
        self.member, self.left, self.right = member, left, right
        self.one = left is None  # whether all members are known to be connected

    @classmethod
    def over(cls, a: "_Node", b: "_Node") -> "_Node":
        return cls(a.bitmap | b.bitmap, min(a.least, b.least), max(a.most, b.most),
                   max(a.extra, b.extra), a.member, a, b)


def join_trees(a: _Node, b: _Node, sets: list[np.ndarray], percent: int, union: LocalUnion) -> None:
    """Connect in ``union`` the members of ``a`` and ``b`` that link."""
    find = union.find

    def refresh(n: _Node) -> None:
        if not n.one:
            n.one = n.left.one and n.right.one and find(n.left.member) == find(n.right.member)

    def visit(a: _Node, b: _Node) -> None:
        if a is b:
            if a.left is not None:
                visit(a.left, a.left)
                visit(a.right, a.right)
                visit(a.left, a.right)
                refresh(a)
            return
        if a.one and b.one and find(a.member) == find(b.member):
            return
        # Both sets of a linked pair hold percent / (100 + percent) of their
        # summed sizes in common.
        overlap = min(a.most, b.most, (a.bitmap & b.bitmap).bit_count() + min(a.extra, b.extra))
        if overlap * (100 + percent) < percent * (a.least + b.least) or \
                100 * min(a.most, b.most) < percent * max(a.least, b.least):
            return
        if a.left is None and b.left is None:
            x, y = sets[a.member], sets[b.member]
            common = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * common >= percent * (len(x) + len(y) - common):
                union.join(a.member, b.member)
        elif b.left is None or (a.left is not None and a.most >= b.most):
            visit(a.left, b)
            visit(a.right, b)
            refresh(a)
        else:
            visit(a, b.left)
            visit(a, b.right)
            refresh(b)

    visit(a, b)


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80,
                   chunk_shingles: int = CHUNK_SHINGLES) -> DataFrame:
    """Group ``docs`` (doc_id, text) by the similarity of their word shingles.

    Two documents link when the Jaccard similarity of their sets of distinct
    ``words``-word shingles is at least ``percent`` / 100. Words are separated
    by ASCII white space and compared with A-Z lower-cased. Returns one row
    per input row: doc_id, n_shingles and component_id, the smallest doc_id
    reachable by links.

    NULL, empty and blank texts have no shingles and link with nothing; a text
    shorter than a shingle links with equal ones. Repeated rows link with one
    another. A row without doc_id keeps a NULL component and links nothing.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                values, bounds = shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)),
                     pa.array(_digests(values, bounds))], names=["doc_id", "n_shingles", "content"])

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, seen = SizeClasses(percent), set()
        for batch in batches:
            for part in text_slices(batch):
                values, bounds = shingle_sets(part.column("text"), words)
                content = _digests(values, bounds)
                # A task sends the segments of equal sets once.
                fresh = []
                for i, c in enumerate(content.tolist()):
                    if c not in seen:
                        seen.add(c)
                        fresh.append(i)
                sizes = np.diff(bounds)[fresh]
                values = values[spread(bounds[:-1][fresh], sizes)]
                bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
                keys, owner = _segment_keys(values, bounds, classes)
                content = content[fresh][owner]
                for at in range(0, len(keys), 1 << 18):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[at:at + (1 << 18)].view(np.int64)),
                         pa.array(content[at:at + (1 << 18)])], names=["segment", "content"])

    known = docs.where("doc_id IS NOT NULL")
    summary = docs.mapInArrow(summarise, "doc_id long, n_shingles long, content long").checkpoint()
    leaders = (summary.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("content")
               .agg(F.min("doc_id").alias("leader"), F.first("n_shingles").alias("n")))
    segments = known.mapInArrow(segment, "segment long, content long")
    shared = (segments.selectExpr(
        "content AS a", "first_value(content) OVER (PARTITION BY segment ORDER BY content) AS b")
        .where("a <> b").distinct())
    groups = connected_components(shared).withColumnRenamed("node", "content")
    # (content, component, leader, n) of every set that may have a partner.
    possible = groups.join(leaders, "content").checkpoint()
    links = _join_groups(known, possible, words, percent, chunk_shingles)
    linked = connected_components(links).withColumnRenamed("node", "content").join(leaders, "content")
    lowest = linked.groupBy("component").agg(F.min("leader").alias("lowest"))
    classes = linked.join(lowest, "component").select("content", F.col("lowest").alias("component"))
    return (summary.join(classes, "content", "left")
            .select("doc_id", "n_shingles", "content", "component")
            .join(leaders.select("content", "leader"), "content", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "leader", "doc_id"))
                    .alias("component_id")))


def _likely_wanted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of those whose doc_id is not a leader in ``ids``.

    The leaders mark bits in a table of bounded size that every task gets, so
    the other texts needn't be shuffled to be dropped by a join. None that is
    wanted gets lost; on far larger corpora more of the others stay.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(_SLOTS))
    marks = (ids.select(slot("leader").alias("slot"))
             .groupBy(F.shiftright("slot", 6).alias("_group"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias("_marks")))
    return (docs.withColumn("_slot", slot("doc_id")).withColumn("_group", F.shiftright("_slot", 6))
            .join(F.broadcast(marks), "_group")
            .where("shiftrightunsigned(_marks, CAST(_slot & 63 AS INT)) & 1 = 1")
            .select(docs.columns))


def _join_groups(docs: DataFrame, possible: DataFrame, words: int, percent: int,
                 chunk_shingles: int) -> DataFrame:
    """Links (a, b) that connect the linked contents of every group."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                values, bounds = shingle_sets(part.column("text"), words)
                # Rows of one doc_id may differ in text; each content takes its own.
                own = pa.array(_digests(values, bounds) == part.column("content").to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [part.column("content"), part.column("component"), part.column("chunks"),
                     binary_column(values, bounds).cast(pa.binary())],
                    names=["content", "component", "chunks", "shingles"]).filter(own)

    chunks = (possible.groupBy("component")
              .agg(F.ceil(F.sum("n") / chunk_shingles).alias("chunks")))
    sets = (_likely_wanted(docs, possible)
            .join(possible.join(chunks, "component"), F.col("doc_id") == F.col("leader"))
            .withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["leader", "content", "text_hash"])
            .select("content", "component", "chunks", "text")
            .mapInArrow(read, "content long, component long, chunks long, shingles binary"))
    # Large groups are cut into chunks; each pair of chunks is one tile.
    tiles = (sets.withColumn("mine", F.expr("pmod(xxhash64(content), chunks)"))
             .withColumn("tile", F.explode(F.expr(
                 "transform(sequence(0L, chunks - 1), k -> struct("
                 "least(mine, k) AS i, greatest(mine, k) AS j))")))
             .select("component", "tile.*", "mine", "content", "shingles"))

    def join(key, table):
        i, j = key[1].as_py(), key[2].as_py()
        ids, mine = table["content"].to_pylist(), table["mine"].to_pylist()
        sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in table["shingles"]]
        bits = 1 << (4 * max(map(len, sets))).bit_length()
        union = LocalUnion(len(ids))
        left = SignatureTree(sets, [k for k, m in enumerate(mine) if m == i], bits) if i in mine else None
        if i == j:
            join_trees(left.root, left.root, sets, percent, union)
        elif left and j in mine:
            right = SignatureTree(sets, [k for k, m in enumerate(mine) if m == j], bits)
            join_trees(left.root, right.root, sets, percent, union)
        roots = [union.find(k) for k in range(len(ids))]
        hit = [k for k, r in enumerate(roots) if r != k]
        return pa.table({"a": pa.array([ids[k] for k in hit], type=pa.int64()),
                         "b": pa.array([ids[roots[k]] for k in hit], type=pa.int64())})

    return tiles.groupBy("component", "i", "j").applyInArrow(join, "a long, b long")
