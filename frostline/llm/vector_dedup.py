"""Near-duplicate vectors by a pigeonhole join over subspaces.

Two unit vectors whose cosine is at least c lie within a squared distance of
2 - 2c. A rotation spreads that distance over all coordinates; cutting them
into blocks leaves at least one block in which the pair stays within its
proportional share. Pairs that do so in any block are verified by the full
cosine.

Equal vectors are joined once. Their rotated forms are stored once, in chunks
of bounded size in the shared folder. A task reads the two chunks it compares,
so no vector is copied for every chunk it meets. Tasks return sums per vector
and a spanning forest of the links, never the pairs themselves.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.components import connected_components
from frostline.llm.storage import flat_array, locate
from frostline.session import run_root, shared_dir

BLOCKS = 8
CHUNK_ROWS = 4096
MOST_TASKS = 10000
_SLACK = 1e-9


def link_vectors(vectors: DataFrame, cosine: float = 0.95, blocks: int = BLOCKS,
                 chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Link rows of ``vectors`` (vec_id, embedding) whose cosine is ``cosine``
    or more, in double precision.

    Returns one row per input row: vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id reachable by links) and kept
    (whether the row is its component's smallest).

    Vectors that are NULL, empty, zero or hold NULL or non-finite components
    link with nothing, nor do vectors of different lengths. Repeated rows are
    links of one another; a row without vec_id takes no part and keeps NULLs.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    clean = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    ) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.when(clean & F.col("vec_id").isNotNull(),
                                 F.col("embedding").cast("array<double>")).alias("embedding"))
    # Equal vectors meet by 128 bits of hashes, which are shorter than they are.
    digest = F.when(F.col("embedding").isNotNull(), F.struct(
        F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")))
    rows = rows.withColumn("digest", digest)
    groups = (rows.where("embedding IS NOT NULL").groupBy("digest")
              .agg(F.min("vec_id").alias("leader"), F.count("*").alias("copies"),
                   F.first("embedding").alias("embedding")).checkpoint())
    total = groups.agg(F.count("*").alias("n")).first()
    if not total["n"]:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))

    chunks = _store_chunks(groups.coalesce(-(-total["n"] // chunk_rows)), run_root(spark, "vectors"), chunk_rows)
    found = _link_chunks(chunks, cosine, blocks).checkpoint()
    links = found.groupBy("leader").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("leader").alias("a"), F.col("root").alias("b")))
    classes = (groups.join(links, "leader", "left")
               .join(components.withColumnRenamed("node", "leader"), "leader", "left")
               .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "leader").alias("component_id")))
    return (rows.select("vec_id", "digest").join(classes, "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _store_chunks(groups: DataFrame, folder: str, chunk_rows: int) -> DataFrame:
    """Store rotated unit vectors; returns (size, chunk), a row per file.

    A file holds rows of 8-byte values: leader, copies and the coordinates.
    """
    def store(batches):
        files, root = locate(folder)
        files.create_dir(root, recursive=True)
        waiting = {}

        def write(size, rows):
            name = uuid.uuid4().hex
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(rows.tobytes())
            return pa.RecordBatch.from_pydict({"size": [int(size)], "chunk": [name]})

        for batch in batches:
            lists = batch.column("embedding")
            lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            for size in np.unique(lengths):
                own = np.flatnonzero(lengths == size)
                x = lists.take(pa.array(own)).flatten().to_numpy().reshape(len(own), size)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ _rotation(size)
                heads = [batch.column(c).to_numpy()[own] for c in ("leader", "copies")]
                rows = np.column_stack([*heads, np.ascontiguousarray(x).view(np.int64)]).astype("<i8")
                if size in waiting:
                    rows = np.concatenate([waiting[size], rows])
                while len(rows) >= chunk_rows:
                    yield write(size, rows[:chunk_rows])
                    rows = rows[chunk_rows:]
                waiting[size] = rows
        for size, rows in waiting.items():
            if len(rows):
                yield write(size, rows)

    return groups.select("leader", "copies", "embedding").mapInArrow(store, "size long, chunk string").withColumn(
        "chunk", F.concat(F.lit(f"{folder}/"), "chunk")).checkpoint()


def _link_chunks(chunks: DataFrame, cosine: float, blocks: int) -> DataFrame:
    """Rows (leader, links, root): partial link counts and forest links."""
    tiles = (chunks.join(chunks.withColumnRenamed("chunk", "other"), "size")
             .where("chunk <= other").checkpoint())

    def load(path, size):
        rows = flat_array(path, "<i8").reshape(-1, size + 2)
        return rows[:, 0], rows[:, 1], np.ascontiguousarray(rows[:, 2:]).view("<f8")

    def join(batches):
        for batch in batches:
            for tile in batch.to_pylist():
                size, same = tile["size"], tile["chunk"] == tile["other"]
                ids, copies, x = load(tile["chunk"], size)
                left = right = np.arange(len(ids))
                if not same:
                    ids, copies, x = (np.concatenate(both) for both in zip((ids, copies, x), load(tile["other"], size)))
                    right = np.arange(len(left), len(ids))
                links, root = _link_tile(x, ids, copies, left, right, blocks, cosine)
                hit = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(v[hit]) for v in (ids, links, root)],
                                                 names=["leader", "links", "root"])

    # The list of tiles is short, but each of them is much work.
    return (tiles.coalesce(1).repartition(max(1, min(tiles.count(), MOST_TASKS)))
            .mapInArrow(join, "leader long, links long, root long"))


def _near_in_a_block(x: np.ndarray, y: np.ndarray, blocks: int, cosine: float) -> np.ndarray:
    """Which pairs stay within a block's share of the allowed distance."""
    near = np.zeros((len(x), len(y)), dtype=bool)
    parts = np.array_split(np.arange(x.shape[1]), min(blocks, x.shape[1]))
    share = (2 - 2 * cosine) / len(parts)
    for part in parts:
        a, b = x[:, part], y[:, part]
        # |a - b|^2 <= share, with the squares as further coordinates of a and b
        a = np.column_stack([a, (a * a).sum(axis=1), np.ones(len(a))])
        b = np.column_stack([-2 * b, np.ones(len(b)), (b * b).sum(axis=1)])
        near |= a @ b.T <= share + _SLACK
    return near


def _link_tile(x, ids, copies, left, right, blocks, cosine, step: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Count the verified links of two chunks and join linked rows.

    Works through strips of bounded size. Returns the links of every row,
    counting copies, and the id that stands for its linked rows in this tile.
    """
    links = np.zeros(len(ids), dtype=np.int64)
    label = np.arange(len(ids))
    same = left is right
    for a in range(0, len(left), step):
        rows = left[a:a + step]
        for b in range(a if same else 0, len(right), step):
            cols = right[b:b + step]
            near = _near_in_a_block(x[rows], x[cols], blocks, cosine)
            if same:
                near &= rows[:, None] < cols
            r0, c0 = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            if not len(r0):
                continue
            rr, cc = rows[r0], cols[c0]
            sub = near[np.ix_(r0, c0)] & (x[rr] @ x[cc].T >= cosine)
            if not sub.any():
                continue
            np.add.at(links, rr, sub @ copies[cc])
            np.add.at(links, cc, copies[rr] @ sub)
            label = _merge(label, rr, cc, sub)
    return links, ids[label]


def _merge(label: np.ndarray, rows: np.ndarray, cols: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Give all rows joined by ``linked`` the smallest label among them."""
    none = len(label)
    while True:
        of_rows, of_cols = label[rows], label[cols]
        low_rows = np.where(linked, of_cols, none).min(axis=1)
        low_cols = np.where(linked, of_rows[:, None], none).min(axis=0)
        before = label.copy()
        np.minimum.at(label, of_rows, low_rows)
        np.minimum.at(label, of_cols, low_cols)
        while (label != label[label]).any():
            label = label[label]
        if (label == before).all():
            return label
